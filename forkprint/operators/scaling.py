"""Standardisation and principal component analysis. Only column statistics are collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, covar_pop, expr, lit

from forkprint.functions.numbers import sum_columns


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each column, fitted on ``n_rows`` rows."""

    n_rows: int
    means: dict[str, float]
    deviations: dict[str, float]
    constant: list[str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Fit the scaling parameters in one pass. Constant columns are centred but not scaled."""
        stat_exprs = [
            expr(f"struct(min({name}), max({name}), avg({name}), stddev_pop({name}))")
            for name in columns
        ]
        n_rows, *column_stats = df.agg(count("*"), *stat_exprs).first()
        means, stddevs, constant_cols = {}, {}, []
        for name, (min_value, max_value, mean, stddev) in zip(columns, column_stats):
            if min_value == max_value:
                mean, stddev = float(min_value or 0), 1.0
                constant_cols.append(name)
            means[name], stddevs[name] = mean, stddev
        return cls(n_rows, means, stddevs, constant_cols)

    def score(self, name: str) -> Column:
        """Return the z-score of column ``name``."""
        return (col(name) - self.means[name]) / self.deviations[name]


@dataclass(frozen=True)
class PrincipalComponent:
    """A component's unit-norm loadings on the standardised columns and its explained variance ratio."""

    loadings: dict[str, float]
    variance_ratio: float | None

    def project(self, scaling: Scaling) -> Column:
        """Project each row onto this component."""
        return sum_columns(
            *(scaling.score(name) * loading for name, loading in self.loadings.items())
        )


def principal_components(
    df: DataFrame, scaling: Scaling, n_components: int = 2
) -> list[PrincipalComponent]:
    """Return the top ``n_components`` principal components of the standardised columns.

    Each is signed so that its largest loading by magnitude is positive. The result is empty unless
    there are more rows than components.
    """
    if scaling.n_rows <= n_components:
        return []
    columns = list(scaling.means)
    scaled = df.select(*(scaling.score(name).alias(name) for name in columns))
    covariance = np.zeros((len(columns), len(columns)))
    upper_triangle = scaled.agg(
        *(covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
    ).first()
    covariance[np.triu_indices(len(columns))] = list(upper_triangle)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    total_variance = eigenvalues.sum()
    return [
        PrincipalComponent(
            dict(
                zip(
                    columns,
                    (vector * np.sign(vector[np.abs(vector).argmax()])).tolist(),
                )
            ),
            float(variance / total_variance) if total_variance else None,
        )
        for variance, vector in zip(
            eigenvalues[::-1][:n_components], eigenvectors.T[::-1]
        )
    ]


def with_pca_scores(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Add the principal component scores ``pc1`` and ``pc2``. The result is empty for fewer than three rows."""
    components = principal_components(df, scaling)
    pc1, pc2 = [component.project(scaling) for component in components] or [
        lit(None).cast("double")
    ] * 2
    return df.withColumns({"pc1": pc1, "pc2": pc2}).filter(lit(bool(components)))
