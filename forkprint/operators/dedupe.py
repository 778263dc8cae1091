"""Deduplicate rows by key.

These functions use aggregations rather than ranking windows: duplicates are combined before the
shuffle, so a skewed key holding a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Tied rows must be exact duplicates."""
    return _deduplicate(rows, keys, order_by, min_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``. Tied rows must be exact duplicates."""
    return _deduplicate(rows, keys, order_by, max_by)


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    aggregates = [
        agg_func(name, sort_key).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates).select(*rows.columns)


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count, ``n_rows``. Null keys compare equal."""
    return rows.groupBy(*keys).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
