"""Sufficient statistics for linear models, computed in a single pass over the data."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, nullif

from forkprint.ml.encoding import Encoding


def compute_encoded_moments(
    df: DataFrame, encoding: Encoding
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and scatter matrix of the encoded features and the target, with the target last.

    Rows are never one-hot expanded. Numeric cross products are summed for each combination of categorical values,
    and only these sums are mapped to feature slots. The driver collects one value per pair of slots.
    """
    task, scaling = encoding.task, encoding.scaling
    n_slots = len(task.numeric) + sum(map(len, encoding.vocabularies.values()))
    # Keyed by index in the cross-product matrix, which ends with a temporary constant term.
    numeric_cols = dict(enumerate(map(scaling.score, task.numeric)))
    numeric_cols |= {
        n_slots: col(task.target) - scaling.means[task.target],
        n_slots + 1: lit(1.0),
    }
    sums_df = (
        df.select(
            *task.categorical,
            *(
                column.alias(f"_{position}")
                for position, column in numeric_cols.items()
            ),
        )
        .groupBy(*task.categorical)
        .agg(
            *(
                expr(f"sum(_{a} * _{b}) AS _{a}_{b}")
                for a, b in combinations_with_replacement(numeric_cols, 2)
            )
        )
    )
    # Within a group, each active one-hot slot is 1, so it can reuse the constant term's sums.
    terms = [(str(position), position) for position in numeric_cols]
    slot_offset = len(task.numeric) - 1
    for index, name in enumerate(task.categorical):
        sums_df = sums_df.withColumn(
            f"_slot{index}", nullif(encoding.code(name), lit(0)) + slot_offset
        )
        terms.append((f"_slot{index}", n_slots + 1))
        slot_offset += len(encoding.vocabularies[name])
    pairs = combinations_with_replacement(terms, 2)
    entries = (
        expr(f"struct(int({i}) AS i, int({j}) AS j, _{a}_{b} AS total)")
        for (i, a), (j, b) in pairs
    )
    table = (
        sums_df.select(inline(array(*entries)))
        .dropna()
        .groupBy("i", "j")
        .sum("total")
        .toArrow()
    )
    i, j, totals = (column.to_numpy() for column in table.columns)
    cross_products = np.zeros((n_slots + 2, n_slots + 2))
    cross_products[i, j] = cross_products[j, i] = totals
    means = cross_products[-1, :-1] / cross_products[-1, -1]
    scatter = cross_products[:-1, :-1] - np.outer(means, cross_products[-1, :-1])
    means[-1] += scaling.means[task.target]
    return means, scatter
