"""Profiling of wide-format balance files, and continuity checks between the historical and recent files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    expr,
    isnotnull,
    lit,
    when,
)

from forkprint.enrichment.balances import FIRST_RECENT_YEAR, consolidate_balances
from forkprint.functions.numbers import (
    round_for_comparison,
    nan_to_null,
    percent,
    percent_change,
)
from forkprint.functions.text import matches_any_pattern
from forkprint.operators.ordering import top_n
from forkprint.operators.quantiles import QUARTILES, describe
from forkprint.operators.reshape import year_columns, unpivot_years
from forkprint.operators.small_results import with_scalar_columns
from forkprint.runtime import materialize

OUTLIER_IQR_MULTIPLIER = 1.5
MAX_TOTAL_DIFFERENCE_PCT = 10
MAX_COVERAGE_JUMP_PCT = 20


def exploration_summary(wide_df: DataFrame) -> DataFrame:
    """Return a one-row profile of the file: size, duplicate rows, value distribution and outlier rate."""
    long_df = unpivot_years(wide_df, [])
    stats = materialize(describe(long_df, ["value"]))
    iqr_margin = OUTLIER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_outlier = ~nan_to_null("value").between(
        col("q1") - iqr_margin, col("q3") + iqr_margin
    )
    outliers = with_scalar_columns(long_df, stats.select("q1", "q3")).agg(
        count_if(is_outlier).alias("n_outliers")
    )
    n_rows = coalesce(F.sum("count"), lit(0))
    counts = (
        wide_df.groupBy(*wide_df.drop("line_id").columns)
        .count()
        .agg(
            n_rows.alias("n_rows"),
            count_distinct("area").alias("n_areas"),
            count_distinct("item").alias("n_items"),
            (n_rows - count("*")).alias("n_duplicate_rows"),
        )
    )
    return with_scalar_columns(with_scalar_columns(counts, stats), outliers).select(
        *counts.columns,
        coalesce("n_values", lit(0)).alias("n_values"),
        "min_value",
        "max_value",
        "mean_value",
        col("population_std").alias("std_value"),
        *QUARTILES,
        "n_outliers",
        percent("n_outliers", "n_values").alias("outlier_pct"),
    )


def highest_peaks(wide_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` series by peak value, with the first year in which each reaches its peak."""
    columns, years = zip(
        *sorted(year_columns(wide_df).items(), key=lambda item: item[1])
    )
    yearly_values = expr(
        f"array({', '.join(f'nanvl({name}, NULL)' for name in columns)})"
    )
    series = wide_df.select(
        "line_id", "area", "item", "element", yearly_values.alias("cells")
    )
    peaks = series.withColumn("peak_value", array_max("cells"))
    peak_year = element_at(
        lit(list(years)), array_position("cells", col("peak_value")).cast("int")
    )
    return (
        top_n(
            peaks.filter(isnotnull("peak_value")),
            n,
            [desc("peak_value"), "line_id"],
            "peak_rank",
        )
        .withColumn("peak_year", peak_year)
        .drop("cells")
    )


def area_overlap(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Report which files contain each raw area name, with its row count in each."""
    areas = history.select("area", lit(True).alias("old")).union(
        recent.select("area", lit(False))
    )
    presence = when(col("n_recent") == 0, "history_only").when(
        col("n_history") == 0, "recent_only"
    )
    return (
        areas.filter(isnotnull("area"))
        .groupBy("area")
        .agg(
            count_if("old").alias("n_history"), count_if(~col("old")).alias("n_recent")
        )
        .select(
            "area",
            presence.otherwise("both").alias("presence"),
            "n_history",
            "n_recent",
        )
    )


def check_file_continuity(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Check that the files' totals agree in the last historical year and that row counts stay stable the next year."""
    last_history_year = FIRST_RECENT_YEAR - 1
    first_recent_year = FIRST_RECENT_YEAR
    comparable_rows = recent.join(
        history.select("area").distinct(), "area", "left_semi"
    )
    amount = nan_to_null(f"y{last_history_year}")
    totals = (
        history.select("element_code", amount.alias("old"))
        .unionByName(
            comparable_rows.select("element_code", amount.alias("new")),
            allowMissingColumns=True,
        )
        .filter(col("element_code") == history.agg(F.min("element_code")).scalar())
    )
    year = col("year")
    coverage = (
        consolidate_balances(history, recent)
        .filter(year.isin(last_history_year, first_recent_year))
        .select(
            (year == last_history_year).cast("double").alias("old"),
            (year == first_recent_year).cast("double").alias("new"),
        )
    )
    return _reconcile_totals(
        f"total_{last_history_year}", totals, MAX_TOTAL_DIFFERENCE_PCT
    ).unionByName(
        _reconcile_totals(
            f"rows_{last_history_year}_{first_recent_year}",
            coverage,
            MAX_COVERAGE_JUMP_PCT,
        )
    )


def _reconcile_totals(
    check_name: str, amounts: DataFrame, tolerance_pct: float
) -> DataFrame:
    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0.0))

    diff_pct = coalesce(
        percent(F.abs(sum_or_zero("new") - sum_or_zero("old")), sum_or_zero("old")),
        lit(0.0),
    )
    return amounts.agg(
        lit(check_name).alias("check_name"),
        sum_or_zero("old").alias("old_value"),
        sum_or_zero("new").alias("new_value"),
        diff_pct.alias("diff_pct"),
        (diff_pct < tolerance_pct).alias("ok"),
    )


def yearly_food_totals(history: DataFrame, recent: DataFrame, food: str) -> DataFrame:
    """Compute global yearly totals of ``food`` across both files; ``change_pct`` reveals any jump at the cutover."""
    totals = materialize(
        consolidate_balances(history, recent)
        .filter(matches_any_pattern("item", [food]))
        .groupBy("year")
        .agg(F.sum("value").alias("total_1000t"), count("*").alias("n_rows"))
    )
    previous_totals = totals.select(
        (col("year") + 1).alias("year"), col("total_1000t").alias("earlier")
    )
    change_pct = round_for_comparison(percent_change("total_1000t", "earlier"))
    return totals.join(previous_totals, "year", "left").select(
        *totals.columns, change_pct.alias("change_pct")
    )
