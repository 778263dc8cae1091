"""Feature discretization: bin indices for numeric features and vocabulary codes for categorical ones.

Trees only compare values, so numeric features do not need to be standardized first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from forkprint.functions.numbers import log_bucket
from forkprint.ml.encoding import Encoding

DEFAULT_BINS = 256

_CELLS_PER_OCTAVE = 512
# Caps the effective width of an empty grid range, such as the gap between zero and the smallest quantity.
_MAX_CELL_GAP = _CELLS_PER_OCTAVE // 8


def build_features_column(encoding: Encoding) -> Column:
    """Build the ``features`` column for :meth:`Binning.bins`. An array transfers to Python faster than a struct."""
    values = *map(col, encoding.task.numeric), *map(
        encoding.code, encoding.task.categorical
    )
    return array(*(value.cast("double") for value in values)).alias("features")


@dataclass(frozen=True)
class Binning:
    """The bin ``edges`` of each numeric feature, and the bin count (``widths``) of every feature."""

    edges: list[list[float]]
    widths: list[int]

    @classmethod
    def fit(
        cls, df: DataFrame, encoding: Encoding, n_bins: int = DEFAULT_BINS
    ) -> Binning:
        """Fit at most ``n_bins`` bins per numeric feature, using a fine log-scale histogram of all rows."""
        if not 2 <= n_bins < 2**15:
            raise ValueError("n_bins must be at least 2 and below 32768.")
        numeric_cols = encoding.task.numeric
        histogram = (
            df.select(
                posexplode(array(*numeric_cols).cast("array<double>")).alias(
                    "feature", "value"
                )
            )
            .groupBy("feature", log_bucket("value", _CELLS_PER_OCTAVE).alias("cell"))
            .agg(count("*"), F.min("value"), F.max("value"))
            .toArrow()
            .sort_by("cell")
        )
        feature_ids, *stats = (column.to_numpy() for column in histogram.columns)
        edges = [
            _compute_bin_edges(*(stat[feature_ids == index] for stat in stats), n_bins)
            for index in range(len(numeric_cols))
        ]
        return cls(
            edges,
            [len(values) + 1 for values in (*edges, *encoding.vocabularies.values())],
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest integer type that can hold every bin index."""
        return np.min_scalar_type(max(self.widths) - 1)

    def bins(self, features: pa.ListArray) -> np.ndarray:
        """Convert a batch of ``features`` to a matrix of bin indices with one row per example."""
        columns = (
            features.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.widths))
            .T
        )
        binned = [
            np.searchsorted(edges, column) for edges, column in zip(self.edges, columns)
        ]
        return np.column_stack([*binned, *columns[len(binned) :]]).astype(
            self.dtype, order="C"
        )


def _compute_bin_edges(
    cells: np.ndarray,
    counts: np.ndarray,
    mins: np.ndarray,
    maxes: np.ndarray,
    n_bins: int,
) -> list[float]:
    """Blend quantile and log-scale spacing equally, so a sparse tail keeps its resolution up to the maximum."""
    gaps = np.diff(cells).clip(max=_MAX_CELL_GAP)
    cut_indices = np.arange(len(gaps))
    if len(cut_indices) >= n_bins:
        blended_cdf = (
            counts.cumsum()[:-1] / counts.sum() + gaps.cumsum() / gaps.sum()
        ) / 2
        cut_indices = np.searchsorted(blended_cdf, np.arange(1, n_bins) / n_bins).clip(
            max=cut_indices[-1]
        )
    edges = np.unique(maxes[cut_indices] / 2 + mins[cut_indices + 1] / 2)
    return edges[np.isfinite(edges)].tolist()
