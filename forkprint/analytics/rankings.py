"""Global totals and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, when

from forkprint.enrichment.meat import TOTAL_CO2_COLUMN, TOTAL_QUANTITY_COLUMN
from forkprint.functions.numbers import round_for_comparison
from forkprint.functions.units import kg_to_megatonnes
from forkprint.operators.ordering import place, top_n
from forkprint.operators.quantiles import describe
from forkprint.runtime import materialize
from forkprint.warehouse.facts import IMPACTS
from forkprint.warehouse.star import Star, is_valid_footprint

RANKING_YEAR = 2020

# The latest years of the meat source are incomplete, so a missing year falls back to the Nth most recent one.
_FALLBACK_YEAR_RANK = 5


def world_by_year(star: Star) -> DataFrame:
    """Sum global CO2, freshwater use and land use per year, and count the contributing areas."""
    sums = [F.sum(name).alias(name) for name in IMPACTS]
    return (
        star.totals(*sums, where=is_valid_footprint())
        .groupBy("year")
        .agg(*sums, count("*").alias("n_areas"))
    )


def rank_categories(star: Star) -> DataFrame:
    """Rank food categories by total and by median footprint."""
    footprints = star.usable_columns("category", "co2_total_kg")
    return describe(footprints, ["co2_total_kg"], ["category"]).select(
        "category",
        col("n_values").alias("n_obs"),
        col("sum_value").alias("co2_total"),
        col("median_value").alias("co2_median"),
        place(desc("sum_value"), "category").alias("total_rank"),
        place(desc("median_value"), "category").alias("median_rank"),
    )


def get_top_emitters(
    star: Star, year: int = RANKING_YEAR, n_overall: int = 20, n_in_year: int = 10
) -> DataFrame:
    """Return the top areas by CO2 in megatonnes, across all years (only areas with a region) and in ``year``."""

    def sum_co2_mt(condition: Column) -> Column:
        return kg_to_megatonnes(F.sum(when(condition, col("co2_total_kg"))))

    totals = materialize(
        star.totals(
            sum_co2_mt(is_valid_footprint()).alias("overall"),
            sum_co2_mt(col("year") == year).alias("in_year"),
            by=(),
        )
    )

    def build_ranking(name: str, co2: Column, n: int) -> DataFrame:
        areas = totals.select("area", "iso3", "region", co2.alias("co2_mt")).filter(
            isnotnull("co2_mt")
        )
        return top_n(areas, n, [desc("co2_mt"), "area"], "list_rank").select(
            lit(name).alias("list_name"), "*"
        )

    overall = build_ranking(
        "all_years", when(isnotnull("region"), col("overall")), n_overall
    )
    return overall.unionByName(build_ranking(f"year_{year}", col("in_year"), n_in_year))


def get_top_meat_consumers(meat: DataFrame, year: int, n: int) -> DataFrame:
    """Return the top ``n`` countries by meat consumption per capita, using a fallback year if ``year`` is missing."""
    meat = materialize(
        meat.select("iso3", "entity", "year", TOTAL_QUANTITY_COLUMN, TOTAL_CO2_COLUMN)
    )
    if meat.filter(col("year") == year).isEmpty():
        recent_years = (
            meat.select("year")
            .distinct()
            .orderBy(desc("year"))
            .take(_FALLBACK_YEAR_RANK)
        )
        if recent_years:
            year = recent_years[
                -1 if len(recent_years) == _FALLBACK_YEAR_RANK else 0
            ].year
    consumption = meat.filter((col("year") == year) & isnotnull(TOTAL_QUANTITY_COLUMN))
    return top_n(
        consumption,
        n,
        [round_for_comparison(TOTAL_QUANTITY_COLUMN).desc(), "iso3"],
        "meat_rank",
    )
