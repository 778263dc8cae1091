"""Reshape between wide format (one column per year) and long format (one row per year)."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, when

_YEAR_HEADER = re.compile(r"[yY](\d{4})")


def year_columns(wide_df: DataFrame, start_year: int = 0) -> dict[str, int]:
    """Map column names like ``y1961`` to their year, from ``start_year`` onwards."""
    years = {
        name: int(match[1])
        for name in wide_df.columns
        if (match := _YEAR_HEADER.fullmatch(name))
    }
    return {name: year for name, year in years.items() if year >= start_year}


def unpivot_years(
    wide_df: DataFrame, id_cols: Sequence[str], start_year: int = 0
) -> DataFrame:
    """Unpivot the year columns into rows of ``id_cols``, ``year`` and ``value``. Null values are kept."""
    years = year_columns(wide_df, start_year)
    if not years:
        raise ValueError(f"No year column from {start_year} on among {wide_df.columns}")
    exploded = posexplode(
        expr(f"array({', '.join(f'double({name})' for name in years)})")
    )
    year = expr(f"array({', '.join(map(str, years.values()))})")[col("_cell")]
    return wide_df.select(*id_cols, exploded.alias("_cell", "value")).select(
        *id_cols, year.alias("year"), "value"
    )


def pivot_to_columns(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[object, str],
) -> DataFrame:
    """Pivot ``value_col`` on ``pivot_col``. ``columns`` maps each pivot value to keep to its output column name.

    A single aggregation replaces an n-way null-safe full outer join.
    """
    aggregates = [
        F.max(when(col(pivot_col) == pivot_value, col(value_col))).alias(name)
        for pivot_value, name in columns.items()
    ]
    return df.filter(col(pivot_col).isin(list(columns))).groupBy(*keys).agg(*aggregates)
