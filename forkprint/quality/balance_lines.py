"""Data quality checks for the long-format balance table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from forkprint.functions.numbers import (
    round_for_comparison,
    is_not_null_or_nan,
    nan_to_null,
)
from forkprint.functions.text import matches_any_pattern
from forkprint.operators.dealing import with_key_totals
from forkprint.operators.ordering import top_n
from forkprint.vocabulary import FIRST_YEAR, LAST_YEAR
from forkprint.warehouse.dimensions import calendar_dimension
from forkprint.warehouse.facts import AREA_ITEM, ELEMENTS, FOOD, LINE_KEY

# 2**14 registers keep the standard error of a HyperLogLog sketch below 1%.
_SKETCH_BITS = 14


def find_duplicate_keys(balances: DataFrame) -> DataFrame:
    """Return duplicate business keys with statistics on how their rows differ.

    A single shuffle identifies the duplicates, so the expensive distinct counts run only on those rows.
    """
    return (
        with_key_totals(balances, LINE_KEY, AREA_ITEM, n_alike=count("*"))
        .filter(col("n_alike") > 1)
        .groupBy(*LINE_KEY)
        .agg(
            F.min("line_id").alias("first_line_id"),
            count("*").alias("n_rows"),
            count_distinct("line_id").alias("n_lines"),
            count_distinct("item_code").alias("n_item_codes"),
            count_distinct("source").alias("n_sources"),
            F.min(nan_to_null("value")).alias("min_value"),
            F.max(nan_to_null("value")).alias("max_value"),
        )
        .select(
            "first_line_id",
            *LINE_KEY,
            "n_rows",
            "n_lines",
            "n_item_codes",
            "n_sources",
            "min_value",
            "max_value",
        )
    )


def rejected_lines(balances: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the lines excluded from the production fact table, with the first failed check as ``reason``."""
    validation_rules = {
        "element": col("element").isin(*ELEMENTS),
        "value": col("has_value"),
        "area": isnotnull("iso3"),
        "item": isnotnull("item"),
        "year": col("year").between(FIRST_YEAR, LAST_YEAR),
    }
    failure_reason = coalesce(
        *(
            when(~rule.eqNullSafe(True), reason)
            for reason, rule in validation_rules.items()
        )
    )
    # Only the value check can differ within a key, so the first line with a value is the first valid one.
    lines = balances.select(
        "line_id", *LINE_KEY, is_not_null_or_nan("value").alias("has_value")
    )
    first_valid_line_id = F.min(when(col("has_value"), col("line_id")))
    duplicate_reason = when(col("line_id") > col("winner"), "repeated_key")
    return (
        with_key_totals(lines, LINE_KEY, AREA_ITEM, winner=first_valid_line_id)
        .join(countries.select("area", "iso3"), "area", "left")
        .select(
            "line_id",
            *LINE_KEY,
            coalesce(failure_reason, duplicate_reason).alias("reason"),
        )
        .filter(isnotnull("reason"))
        .dropDuplicates(["line_id"])
    )


def calendar_coverage(balances: DataFrame) -> DataFrame:
    """Count distinct lines, lines with a value, areas and items per calendar year; years without data get zeros."""
    in_range = balances.filter(col("year").between(FIRST_YEAR, LAST_YEAR))
    line_counts = (
        in_range.select(
            "year", "line_id", is_not_null_or_nan("value").alias("has_value")
        )
        .distinct()
        .groupBy("year")
        .agg(count("*").alias("n_lines"), count_if("has_value").alias("n_values"))
    )
    name_counts = in_range.groupBy("year").agg(
        count_distinct("area").alias("n_areas"), count_distinct("item").alias("n_items")
    )
    return (
        calendar_dimension(balances.sparkSession)
        .join(line_counts, "year", "left")
        .join(name_counts, "year", "left")
        .fillna(0)
    )


def estimated_coverage(balances: DataFrame) -> DataFrame:
    """Estimate distinct areas, items and series per year and overall, in one pass that shuffles only HLL sketches."""
    metrics = {
        "approx_areas": ["area"],
        "approx_items": ["item"],
        "approx_series": ["area", "item", "element"],
    }

    def build_sketch(columns: list[str]) -> Column:
        all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), _SKETCH_BITS)

    yearly = (
        balances.filter(isnotnull("year"))
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            *(build_sketch(columns).alias(name) for name, columns in metrics.items()),
        )
        .select(col("year").cast("string").alias("period"), "n_rows", *metrics)
    )
    overall = yearly.agg(
        lit("all"),
        coalesce(F.sum("n_rows"), lit(0)),
        *(hll_union_agg(name) for name in metrics),
    )
    return yearly.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in metrics}
    )


def top_areas(balances: DataFrame, food: str, year: int, n: int) -> DataFrame:
    """Return the top ``n`` areas by raw quantity of ``food`` in ``year``, including duplicates and aggregate rows."""
    totals = (
        balances.filter(
            (col("year") == year) & (col("element") == FOOD) & isnotnull("area")
        )
        .filter(is_not_null_or_nan("value") & matches_any_pattern("item", [food]))
        .groupBy("area")
        .agg(F.sum("value").alias("total_1000t"))
    )
    return top_n(
        totals, n, [round_for_comparison("total_1000t").desc(), "area"], "area_rank"
    )
