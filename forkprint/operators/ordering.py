"""Row numbers, cumulative counts and ranks that never shuffle a group of unknown size into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from forkprint.operators.dealing import task_count
from forkprint.runtime import materialize

MAX_WINDOW_ROWS = 500_000

_BLOCK_BITS = 17
_RANGE_ROWS = 1_000_000
_SAMPLES_PER_RANGE = 200

Order = Sequence[Column | str]


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Order,
    weight: Column,
    output_col: str,
    group_cols: Sequence[str] = (),
    largest_group: float = math.inf,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in each row's group.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition computes its
    own running sum, offset by the totals of earlier partitions. A plain window is used instead when
    ``largest_group``, an upper bound on group size that the caller has verified, is small enough.
    ``order_by`` must be unique within each group.
    """
    if group_cols and largest_group <= MAX_WINDOW_ROWS:
        return df.withColumn(
            output_col,
            _sum_preceding(weight, Window.partitionBy(*group_cols).orderBy(*order_by)),
        )

    repartitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so both branches below must read the same materialized result.
    materialized = materialize(repartitioned).withColumn(
        "_part", struct("_slice", *group_cols)
    )
    offset_window = Window.partitionBy(
        *(col("_part")[name] for name in group_cols)
    ).orderBy("_part._slice")
    offsets = (
        materialized.groupBy("_part")
        .agg(F.sum(weight).alias("_weight"))
        .select("_part", _sum_preceding(col("_weight"), offset_window).alias("_offset"))
    )
    return (
        materialized.withColumn(
            "_within",
            _sum_preceding(weight, Window.partitionBy("_part").orderBy(*order_by)),
        )
        .join(offsets, "_part", "left")
        .select(*df.columns, (col("_offset") + col("_within")).alias(output_col))
    )


def _sum_preceding(weight: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def row_numbers(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    group_cols: Sequence[str] = (),
    largest_group: float = math.inf,
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by ``order_by``. Scales to groups of any size."""
    return with_exclusive_prefix_sum(
        df, order_by, lit(1), output_col, group_cols, largest_group
    ).withColumn(output_col, col(output_col) + 1)


def value_counts(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    largest_group: float = math.inf,
) -> DataFrame:
    """Count the rows equal to (``n_equal``) and less than (``n_below``) each distinct value in a group."""
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("n_equal"))
    return with_exclusive_prefix_sum(
        counts, [value_col], col("n_equal"), "n_below", group_cols, largest_group
    )


def mean_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` with its global rank. Ties get their average rank, and nulls stay null.

    Each block of rows shuffles only its distinct values and their counts, which are ranked per column and value
    range and then mapped back to the block. Full rows are shuffled once, regardless of the number of columns.
    """
    double_cols = {name: col(name).cast("double") for name in columns}
    block_id = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    materialized = materialize(df.withColumns({**double_cols, "_block": block_id}))
    n_rows = materialized.count()
    range_bounds = _estimate_range_bounds(materialized, columns, n_rows)
    n_tasks = task_count(df.sparkSession, n_rows)

    def count_values(block: pa.Table) -> pa.Table:
        histograms = []
        for col_idx, name in enumerate(columns):
            values = block[name].to_numpy()
            values, counts = np.unique(values[~np.isnan(values)], return_counts=True)
            offsets = np.array(
                [0, *np.searchsorted(values, range_bounds[col_idx]), len(values)], "i4"
            )
            histogram = {
                "_block": np.full(len(offsets) - 1, block["_block"][0].as_py()),
                "column": np.full(len(offsets) - 1, col_idx),
                "range": np.arange(len(offsets) - 1),
                "n_below": np.append(0, counts.cumsum())[offsets[:-1]],
                "values": pa.ListArray.from_arrays(offsets, values),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype("i4")),
            }
            histograms.append(pa.table(histogram))
        return pa.concat_tables(histograms)

    def assign_ranks(block: pa.Table, block_ranks: pa.Table) -> pa.Table:
        block_ranks = block_ranks.sort_by("range")
        for col_idx, name in enumerate(columns):
            values = np.array(block[name].to_numpy())
            ranks = block_ranks.filter(pc.equal(block_ranks["column"], col_idx))[
                "ranks"
            ]
            is_missing = np.isnan(values)
            values[~is_missing] = pc.list_flatten(ranks).to_numpy()[
                np.unique(values[~is_missing], return_inverse=True)[1]
            ]
            block = block.set_column(
                block.column_names.index(name), name, pa.array(values, mask=is_missing)
            )
        return block.drop_columns("_block")

    key_schema = "_block bigint, column bigint, range bigint"
    blocks = materialized.repartition(n_tasks, "_block").groupBy("_block")
    ranked = (
        blocks.applyInArrow(
            count_values,
            f"{key_schema}, n_below bigint, values array<double>, counts array<int>",
        )
        .repartition(n_tasks, "column", "range")
        .groupBy("column", "range")
        .applyInArrow(_rank_range, f"{key_schema}, ranks array<double>")
        .repartition(n_tasks, "_block")
    )
    return blocks.cogroup(ranked.groupBy("_block")).applyInArrow(
        assign_ranks, materialized.drop("_block").schema
    )


def _estimate_range_bounds(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> list[list[float]]:
    """Estimate boundaries that split each column into ranges of similar row count. They affect only partitioning."""
    n_ranges = math.ceil(n_rows / _RANGE_ROWS)
    if n_ranges < 2:
        return [[] for _ in columns]
    sampled = df.sample(fraction=min(1.0, _SAMPLES_PER_RANGE / _RANGE_ROWS), seed=0)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    return [
        sorted(set(values))
        for values in sampled.approxQuantile(
            list(columns), probabilities, 0.1 / n_ranges
        )
    ]


def _rank_range(parcels: pa.Table) -> pa.Table:
    """Compute the average ranks of the values in one range.

    ``parcels`` has one row per block, with its value counts and the number of its values below the range.
    """
    values, counts = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("values", "counts")
    )
    inverse = np.unique(values, return_inverse=True)[1]
    n_equal = np.bincount(inverse, counts)
    ranks = pc.sum(parcels["n_below"]).as_py() + n_equal.cumsum() - (n_equal - 1) / 2
    offsets = np.append(
        0, pc.list_value_length(parcels["values"]).to_numpy().cumsum()
    ).astype("i4")
    block_ranks = pa.ListArray.from_arrays(offsets, ranks[inverse])
    return parcels.select(["_block", "column", "range"]).append_column(
        "ranks", block_ranks
    )


def place(*order_by: Column | str) -> Column:
    """Return a 1-based row number sorted by ``order_by``. The window is unpartitioned, so use only on small results."""
    return row_number().over(Window.orderBy(*order_by))


def top_n(df: DataFrame, n: int, order_by: Order, output_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered in a leading column. Each task keeps only its top ``n``."""
    return (
        df.orderBy(*order_by).limit(n).select(place(*order_by).alias(output_col), "*")
    )
