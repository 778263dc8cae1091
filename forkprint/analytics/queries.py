"""Dashboard queries that run on a directory of source tables.

Queries that need only the star schema also run on a stored warehouse. ``iso3`` and ``year`` filter the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkprint.analytics import countries, dashboard, diet, rankings
from forkprint.enrichment import meat
from forkprint.sources.tables import Sources
from forkprint.warehouse.store import open_star


def country_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's yearly food footprint, in total and per capita."""
    return countries.build_yearly_summary(open_star(spark, data_dir))


def dashboard_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country, region and year filter options."""
    return countries.get_filter_options(
        open_star(spark, data_dir, with_indicators=False)
    )


def dashboard_panels(
    spark: SparkSession, data_dir: str, iso3: str | None = None, year: int | None = None
) -> DataFrame:
    """Return the card, timeline, category and item panels of the country view."""
    return dashboard.panels(open_star(spark, data_dir), dashboard.Request(iso3, year))


def footprint_by_stage(
    spark: SparkSession, data_dir: str, iso3: str | None = None
) -> DataFrame:
    """Return each country's yearly CO2 by life-cycle stage, scarcity-weighted water use and eutrophying emissions."""
    return countries.aggregate_by_lifecycle_stage(
        open_star(spark, data_dir, with_indicators=False).narrowed(iso3)
    )


def country_snapshot_cards(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    region: str | None = None,
    metric: str = "co2_per_capita",
) -> DataFrame:
    """Return the map and country card data for one year (default: latest)."""
    return countries.build_country_snapshot(
        open_star(spark, data_dir), year, region, metric
    )


def country_timeline(
    spark: SparkSession, data_dir: str, iso3: str | None = None
) -> DataFrame:
    """Return each country's yearly CO2, combining its former and current names."""
    timelines = countries.build_country_timelines(
        open_star(spark, data_dir).narrowed(iso3)
    )
    return timelines.select("iso3", "year", "co2_total", "population", "co2_per_capita")


def footprint_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily CO2 per capita for each country, each region and the world."""
    return countries.compute_daily_baselines(open_star(spark, data_dir))


def country_distribution_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's percent rank and the global quartiles for the four peer metrics, by year."""
    return countries.compute_distribution_positions(open_star(spark, data_dir))


def world_footprint_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global food footprint per year: CO2, freshwater use and land use."""
    return rankings.world_by_year(open_star(spark, data_dir, with_indicators=False))


def category_footprint_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank food categories by total and by median footprint."""
    return rankings.rank_categories(open_star(spark, data_dir, with_indicators=False))


def top_emitting_countries(
    spark: SparkSession, data_dir: str, year: int = rankings.RANKING_YEAR
) -> DataFrame:
    """Return the countries with the highest food CO2, across all years and in ``year``."""
    return rankings.get_top_emitters(
        open_star(spark, data_dir, with_indicators=False), year
    )


def top_meat_consumers(
    spark: SparkSession, data_dir: str, year: int = 2015, n: int = 10
) -> DataFrame:
    """Return the top ``n`` countries by meat consumption per capita."""
    sources = Sources(spark, data_dir)
    meat_co2 = meat.compute_meat_co2(
        meat.deduplicate_meat_supply(sources["meat_supply"]), sources["product_factors"]
    )
    return rankings.get_top_meat_consumers(meat_co2, year, n)


def diet_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily, weekly and yearly CO2 of each saved menu."""
    sources = Sources(spark, data_dir)
    return diet.compute_menu_footprints(
        sources["diet_menus"], sources["diet_foods"], ["user_id"]
    )


def diet_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each menu with the selected country, region or world per capita baseline."""
    sources = Sources(spark, data_dir)
    return diet.compare_to_baselines(
        sources["diet_menus"], sources["diet_foods"], open_star(spark, data_dir)
    )


def diet_change_by_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly CO2 per food between each user's current and reference menus."""
    sources = Sources(spark, data_dir)
    return diet.compare_menus_by_food(sources["diet_menus"], sources["diet_foods"])


def diet_food_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank foods by CO2 per kilogram, with their menu counts and weekly CO2 across all saved menus."""
    sources = Sources(spark, data_dir)
    return diet.rank_foods(sources["diet_menus"], sources["diet_foods"])
