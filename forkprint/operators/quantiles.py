"""Exact quartiles for groups of any size, without a full sort or buffering a group in memory."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    element_at,
    floor,
    inline,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from forkprint.functions.numbers import (
    sum_columns,
    is_not_null_or_nan,
    nan_to_null,
    log_bucket,
)
from forkprint.operators.ordering import with_exclusive_prefix_sum
from forkprint.runtime import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

_CELLS_PER_OCTAVE = 64


def describe(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute count, moments, min, max and exact quartiles for each group and ``measure`` that has values.

    A histogram with fixed logarithmic buckets, built from additive counts, locates the quartiles.
    Only the values in those buckets, each about one percent wide, are then shuffled and sorted.
    ``df`` is scanned three times, so it should be materialized.
    """
    numeric_df = df.select(
        *group_cols,
        *(nan_to_null(col(name).cast("double")).alias(name) for name in measures),
    )
    group_key = struct(*group_cols, "measure").alias("_group")
    summary = (
        numeric_df.groupBy(*group_cols)
        .agg(array(*map(_moments, measures)).alias("figures"))
        .select(*group_cols, inline("figures"))
        .select("*", group_key)
    )
    values = (
        numeric_df.unpivot(list(group_cols), list(measures), "measure", "_value")
        .dropna(subset="_value")
        .select(
            group_key, "_value", log_bucket("_value", _CELLS_PER_OCTAVE).alias("_cell")
        )
    )
    buckets = materialize(_quartile_cells(values))
    value_counts = (
        values.join(buckets, ["_group", "_cell"])
        .groupBy(*buckets.columns, "_value")
        .agg(count("*").alias("length"))
    )
    max_bucket_size = buckets.agg(F.max("n_inside")).first()[0] or 0
    quartiles = (
        with_exclusive_prefix_sum(
            value_counts,
            ["_value"],
            col("length"),
            "start",
            ["_group", "_cell"],
            max_bucket_size,
        )
        .withColumn("start", col("n_before") + col("start"))
        .groupBy("_group")
        .agg(
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )
    return summary.join(quartiles, "_group").drop("_group")


def _moments(measure: str) -> Column:
    return struct(
        lit(measure).alias("measure"),
        count(measure).alias("n_values"),
        F.sum(measure).alias("sum_value"),
        avg(measure).alias("mean_value"),
        stddev_samp(measure).alias("sample_std"),
        stddev_pop(measure).alias("population_std"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
    )


def _quartile_cells(values: DataFrame) -> DataFrame:
    """Return the buckets needed for each group's quartiles. Buckets are fixed, so the window size is bounded."""
    window = Window.partitionBy("_group")
    n_before = col("n_before")
    bucket_size = col("n_inside")
    positions = (
        probability * (col("n_values") - 1) for probability in QUARTILES.values()
    )
    return (
        values.groupBy("_group", "_cell")
        .agg(count("*").alias("n_inside"))
        .withColumn(
            "n_before", F.sum(bucket_size).over(window.orderBy("_cell")) - bucket_size
        )
        .withColumn("n_values", F.sum(bucket_size).over(window))
        .filter(
            reduce(
                operator.or_,
                (
                    (pos > n_before - 1) & (pos < n_before + bucket_size)
                    for pos in positions
                ),
            )
        )
    )


def _value_at(position: Column) -> Column:
    """Return an aggregate over a group's value counts that selects the value at the 0-based sorted ``position``."""
    return F.max(
        when((position - col("start")).between(0, col("length") - 1), col("_value"))
    )


def _quantile(probability: float) -> Column:
    position = probability * (col("n_values") - 1)
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - floor(position))
    )


def quartile_edges(
    df: DataFrame, measure: str, weight: Column | None = None
) -> list[float | None]:
    """Return the upper edges of the four quartile bins of ``measure``, counting each row ``weight`` times."""
    value_counts = (
        df.filter(is_not_null_or_nan(measure))
        .groupBy(col(measure).cast("double").alias("_value"))
        .agg((count("*") if weight is None else F.sum(weight)).alias("length"))
    )
    cumulative_counts = with_exclusive_prefix_sum(
        value_counts, ["_value"], col("length"), "start"
    )
    cumulative_counts = cumulative_counts.withColumn(
        "n_values", value_counts.agg(F.sum("length")).scalar()
    )
    return list(
        cumulative_counts.agg(
            *map(_quantile, QUARTILES.values()), F.max("_value")
        ).first()
    )


def with_quartile(
    df: DataFrame, measure: str, edges: Sequence[float | None]
) -> DataFrame:
    """Add ``quartile``, 1 to 4, and its ``upper_edge``. A value on an edge belongs to the lower quartile."""
    upper_edges = array(*(lit(edge).cast("double") for edge in edges))
    quartile = sum_columns(
        lit(1), *((col(measure) > upper_edges[index]).cast("int") for index in range(3))
    )
    return df.withColumns(
        {"quartile": quartile, "upper_edge": element_at(upper_edges, quartile)}
    )
