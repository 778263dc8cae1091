"""Footprint aggregates at country, region and world level.

Indicators are joined after the footprints are aggregated, so join fan-out never multiplies a
country's population by its number of items or names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from forkprint.functions.numbers import round_for_comparison, percent_or_zero, positive
from forkprint.functions.units import format_mass
from forkprint.operators.dedupe import keep_last
from forkprint.operators.ordering import row_numbers, value_counts
from forkprint.operators.quantiles import QUARTILES, describe
from forkprint.runtime import materialize
from forkprint.vocabulary import DAYS_PER_YEAR, INDICATORS
from forkprint.warehouse.facts import FACTORS
from forkprint.warehouse.star import Star, is_animal

PEER_METRICS = ("co2_per_capita", "pib_per_capita", "taux_urbanisation", "pct_animal")
MAP_METRICS = ("co2_total", *PEER_METRICS)
WORLD = "World"

# Maps each measure in the life-cycle stage breakdown to its per-kg factor column.
STAGE_FACTORS = {
    **{
        factor.replace("_per_kg", "_kg"): factor
        for factor in FACTORS
        if factor.startswith("co2_")
    },
    "scarcity_water_litres": "scarcity_water_per_kg",
    "eutrophying_g": "eutrophying_per_kg",
}


def sum_co2() -> Column:
    """Sum CO2 as ``co2_total``; the result is null if all values are null."""
    return F.sum("co2_total_kg").alias("co2_total")


def sum_animal_co2() -> Column:
    """Sum the CO2 of animal foods as ``co2_animal``; other rows count as 0."""
    return F.sum(when(is_animal(), col("co2_total_kg")).otherwise(0.0)).alias(
        "co2_animal"
    )


def co2_per_capita() -> Column:
    """Divide ``co2_total`` by population, returning null if the population is null or zero."""
    return try_divide("co2_total", "population").alias("co2_per_capita")


def build_yearly_summary(star: Star) -> DataFrame:
    """Return the total and per capita footprint, animal share and indicators for each area and year."""
    totals = star.totals(
        sum_co2(), F.sum("quantite_1000t").alias("quantite_total"), sum_animal_co2()
    )
    return star.with_indicators(totals).select(
        "area",
        "year",
        "iso3",
        "region",
        "co2_total",
        "quantite_total",
        "co2_animal",
        *INDICATORS,
        co2_per_capita(),
        percent_or_zero("co2_animal", "co2_total").alias("pct_animal"),
    )


def build_summary_for_year(star: Star, year: int | None = None) -> DataFrame:
    """Filter :func:`build_yearly_summary` to one year (default: latest). Only that year's facts are shuffled."""
    return build_yearly_summary(star).filter(
        col("year") == lit(star.latest_year() if year is None else year)
    )


def get_filter_options(star: Star) -> DataFrame:
    """Return the dashboard filter options: the countries, regions and years with facts, numbered alphabetically.

    Country rows include their ``iso3`` and ``region``.
    """
    stack_expr = expr(
        "stack(3, 'area', area, iso3, region, 'region', region, NULL, region, 'year', string(year), NULL, NULL)"
        " AS (picker, choice, iso3, region)"
    )
    choices = (
        star.totals(count("*")).select(stack_expr).dropna(subset="choice").distinct()
    )
    return row_numbers(
        choices, [collate("choice", "UNICODE"), "choice"], "position", ["picker"]
    )


def build_country_snapshot(
    star: Star,
    year: int | None = None,
    region: str | None = None,
    metric: str = "co2_per_capita",
) -> DataFrame:
    """Return the map and country card data for one year and metric, optionally filtered by region."""
    if metric not in MAP_METRICS:
        raise ValueError(f"metric must be one of {MAP_METRICS}, not {metric!r}")
    summary = build_summary_for_year(star, year)
    if region is not None:
        summary = summary.filter(col("region") == region)
    return summary.select(
        "area",
        "year",
        "iso3",
        "region",
        col(metric).alias("metric_value"),
        isnotnull(metric).alias("on_map"),
        "pct_animal",
        format_mass("co2_total").alias("co2_label"),
    )


def build_country_timelines(star: Star) -> DataFrame:
    """Sum yearly CO2 per ``iso3`` across former and current country names, with region and indicators."""
    totals_by_iso3 = (
        star.totals(sum_co2())
        .groupBy("iso3", "region", "year")
        .agg(F.sum("co2_total").alias("co2_total"))
    )
    return star.with_indicators(totals_by_iso3).select("*", co2_per_capita())


def aggregate_by_lifecycle_stage(star: Star) -> DataFrame:
    """Sum CO2 by life-cycle stage, scarcity-weighted water use and eutrophying emissions per ``iso3`` and year.

    Each stage has its own factor, so the stages may not add up to the total.
    """
    factors = star.products.select(
        "product_id", *(name for name in FACTORS if name not in star.footprints.columns)
    )
    sums = (
        F.sum(col("quantite_kg") * col(factor)).alias(measure)
        for measure, factor in STAGE_FACTORS.items()
    )
    return star.items().join(factors, "product_id").groupBy("iso3", "year").agg(*sums)


def compute_daily_baselines(star: Star) -> DataFrame:
    """Compute daily CO2 per capita for each country, each region and the world, in its latest year with facts."""
    scopes = expr(
        f"stack(3, 'country', iso3, 'region', region, 'world', '{WORLD}') AS (scope, scope_name)"
    )
    yearly_totals = (
        build_country_timelines(star)
        .select(scopes, col("year").alias("ref_year"), "co2_total", "population")
        .filter(isnotnull("scope_name"))
        .groupBy("scope", "scope_name", "ref_year")
        .agg(
            F.sum("co2_total").alias("co2_total"),
            F.sum("population").alias("population"),
        )
    )
    per_person_day = col("co2_total") / positive("population") / DAYS_PER_YEAR
    return keep_last(yearly_totals, ["scope", "scope_name"], ["ref_year"]).withColumn(
        "co2_person_day", per_person_day
    )


def compute_distribution_positions(star: Star) -> DataFrame:
    """Return each area's value and percent rank per year and peer metric, with that distribution's quartiles."""
    summary = materialize(
        build_yearly_summary(star).select("area", "year", *PEER_METRICS)
    )
    metric_values = (
        summary.unpivot(["area", "year"], list(PEER_METRICS), "metric", "value")
        .filter(isnotnull("value"))
        .withColumn("level", round_for_comparison("value"))
    )
    level_counts = value_counts(
        metric_values, "level", ["year", "metric"], largest_group=star.countries.count()
    )
    metric_stats = describe(summary, PEER_METRICS, ["year"]).withColumnRenamed(
        "measure", "metric"
    )
    share_below = coalesce(try_divide("n_below", col("n_values") - 1), lit(0.0))
    return (
        metric_values.join(level_counts, ["year", "metric", "level"], "left")
        .join(metric_stats, ["year", "metric"], "left")
        .select(
            "area",
            "year",
            "metric",
            "value",
            *QUARTILES,
            share_below.alias("share_below"),
        )
    )
