"""Operators on yearly time series. Each series has one row per year, so window partitions stay small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    last,
    row_number,
    struct,
    try_divide,
    when,
)

from forkprint.functions.numbers import sum_columns


def interpolate_nulls(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls by linear interpolation between the nearest non-null values.

    Rows are treated as evenly spaced regardless of their ``order_col`` values, and nothing is extrapolated.
    The added column ``n_filled`` counts the interpolated values in each row.
    """
    asc_window = Window.partitionBy(*keys).orderBy(order_col)
    # A running frame over the reversed order takes linear time; an unbounded following frame would not.
    desc_window = Window.partitionBy(*keys).orderBy(desc(order_col))

    def last_non_null(name: str, window) -> Column:
        point = when(
            isnotnull(name),
            struct(col("_step").alias("step"), col(name).alias("value")),
        )
        return last(point, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def interpolate(name: str) -> Column:
        before = col(f"_before_{name}")
        after = col(f"_after_{name}")
        slope = try_divide(after.value - before.value, after.step - before.step)
        return coalesce(name, before.value + slope * (col("_step") - before.step))

    with_neighbours = (
        df.withColumn("_step", row_number().over(asc_window))
        .withColumns(
            {f"_before_{name}": last_non_null(name, asc_window) for name in columns}
        )
        .withColumns(
            {f"_after_{name}": last_non_null(name, desc_window) for name in columns}
        )
    )
    values = {name: interpolate(name) for name in columns}
    n_filled = sum_columns(
        *(
            (isnull(name) & value.isNotNull()).cast("int")
            for name, value in values.items()
        )
    )
    return with_neighbours.withColumns({**values, "n_filled": n_filled}).select(
        *df.columns, "n_filled"
    )
