"""Repartition by row count before an aggregation, window or write.

When nearly every key is unique, map-side aggregation saves nothing. It holds a whole file split in memory and
scatters similar rows, which then compress poorly. Repartitioning by a subset of the key columns first avoids
both problems. Sampling only determines the partitioning; every row is processed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forkprint.runtime import materialize
from forkprint.vocabulary import SEED

TASK_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20

_LEAST_TASK_ROWS = 20_000
_SAMPLES_PER_TASK = 500
_SKEW_FACTOR = 8
_PARTS_PER_TASK = 4
_MAX_SCANS = 64


class SizeEstimate(NamedTuple):
    """Approximate row count and a skew flag, set when one key far exceeds the target partition size."""

    n_rows: int
    is_crowded: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> SizeEstimate:
        """Estimate the row count and key skew in one pass over ``rows``, which should be cheap to scan."""
        fraction = min(1.0, _SAMPLES_PER_TASK / TASK_ROWS)
        key_counts = (
            rows.select(*keys)
            .sample(fraction=fraction, seed=SEED)
            .groupBy(*keys)
            .count()
        )
        total_rows, max_key_rows = (
            (count or 0) / fraction
            for count in key_counts.agg(F.sum("count"), F.max("count")).first()
        )
        return cls(round(total_rows), max_key_rows > _SKEW_FACTOR * TASK_ROWS)


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that limits tasks to about ``TASK_ROWS`` rows and uses all cores given enough data."""
    return max(
        math.ceil(n_rows / TASK_ROWS),
        min(spark.sparkContext.defaultParallelism, n_rows // _LEAST_TASK_ROWS),
        1,
    )


def repartition_by_range(
    rows: DataFrame, order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Range-partition ``rows`` evenly on ``order_by``, deriving the partition count from ``n_rows``."""
    return rows.repartitionByRange(task_count(rows.sparkSession, n_rows), *order_by)


def split_scan_by_period(rows: DataFrame, period_col: str, n_rows: int) -> DataFrame:
    """Split the scan of a table partitioned by ``period_col`` into small tasks without a shuffle.

    Spark divides a scan among the cores, so task size grows with scan size. This unions several scans,
    based on ``n_rows``, that each read only a few partition directories.
    """
    n_scans = min(
        n_rows // (TASK_ROWS * rows.sparkSession.sparkContext.defaultParallelism) + 1,
        _MAX_SCANS,
    )
    scan_id = pmod(coalesce(period_col, lit(0)), lit(n_scans))
    return reduce(DataFrame.union, (rows.filter(scan_id == i) for i in range(n_scans)))


def repartition_for_grouping(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before grouping by a superset of them.

    Small or skewed inputs are returned unchanged and rely on map-side aggregation instead.
    """
    estimate = SizeEstimate.of(rows, keys)
    if estimate.is_crowded or estimate.n_rows <= TASK_ROWS:
        return rows
    return rows.repartition(task_count(rows.sparkSession, estimate.n_rows), *keys)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Left, semi or anti join ``rows`` to ``dimension``, a table with a few numeric or string values per ``key``.

    The dimension is broadcast if it fits in ``MAX_BROADCAST_BYTES``, unless the session disables broadcast joins.
    Otherwise both sides are repartitioned, with skewed keys salted and their dimension rows replicated per salt.
    """
    spark = rows.sparkSession
    string_cols = [name for name, dtype in dimension.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * (
        len(dimension.columns) + 1
    )
    n_dimension_rows, n_bytes = dimension.agg(F.count("*"), F.sum(row_bytes)).first()
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES and not broadcast_disabled:
        return rows.join(broadcast(dimension), key, how)

    fraction = min(1.0, _SAMPLES_PER_TASK / TASK_ROWS)
    sampled = rows.select(key).sample(fraction=fraction, seed=SEED)
    key_counts = materialize(
        sampled.groupBy(key).agg(ceil(F.count("*") / fraction).alias("_size"))
    )
    n_tasks = task_count(
        spark, n_dimension_rows + (key_counts.agg(F.sum("_size")).first()[0] or 0)
    )
    n_salts = coalesce(ceil(col("_size") * _PARTS_PER_TASK / TASK_ROWS), lit(1))
    skewed_keys = broadcast(key_counts.filter(n_salts > 1))
    # Null keys never match, so those rows can be spread across all partitions.
    row_salt = pmod(
        xxhash64("*"), when(isnull(key), n_tasks * _PARTS_PER_TASK).otherwise(n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_rows, salted_dimension = (
        df.join(skewed_keys, key, "left")
        .withColumn("_part", salt)
        .drop("_size")
        .repartition(n_tasks, key, "_part")
        for df, salt in ((rows, row_salt), (dimension, all_salts))
    )
    return salted_rows.join(salted_dimension, [key, "_part"], how).drop("_part")


def with_key_totals(
    rows: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row. ``partition_by`` must be a subset of ``keys``. Null keys compare equal."""
    estimate = SizeEstimate.of(rows, partition_by)
    if estimate.is_crowded:
        keyed = rows.withColumn("_key", struct(*keys))
        per_key = keyed.groupBy("_key").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return keyed.drop(*aggregates).join(per_key, "_key", "left").drop("_key")
    repartitioned = rows.repartition(
        task_count(rows.sparkSession, estimate.n_rows), *partition_by
    )
    return repartitioned.withColumns(
        {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
    )


def lookup_by_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to each row, taking the maximum per key, or null if there is no match.

    Unlike a join, this shuffles by ``partition_by`` alone, so rows that share it stay co-located for the next step.
    """
    aggregates = {name: F.max(name) for name in lookup.columns if name not in keys}
    combined = rows.withColumn("_asks", lit(True)).unionByName(
        lookup, allowMissingColumns=True
    )
    return (
        with_key_totals(combined, keys, partition_by, **aggregates)
        .filter("_asks")
        .select(*rows.columns, *aggregates)
    )


def with_exists_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Add a boolean ``present`` column indicating whether the row's key exists in ``lookup``."""
    flagged_keys = lookup.select(*keys, lit(True).alias("present"))
    return lookup_by_key(rows, flagged_keys, keys, partition_by).withColumn(
        "present", isnotnull("present")
    )
