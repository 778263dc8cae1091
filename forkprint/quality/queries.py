"""Data profiling and audit queries that run on a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forkprint.enrichment import meat
from forkprint.enrichment.indicators import fill_indicator_gaps
from forkprint.operators.sampling import uniform_sample
from forkprint.quality import balance_lines, coverage, wide_files
from forkprint.runtime import materialize, resolve_output_dir
from forkprint.sources.json_files import write_json
from forkprint.sources.tables import Sources
from forkprint.vocabulary import SEED
from forkprint.warehouse.dimensions import indicator_series
from forkprint.warehouse.facts import LINE_KEY
from forkprint.warehouse.star import source_countries, source_products
from forkprint.warehouse.store import open_star


def source_exploration_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the historical balance file (size, duplicates, distribution, outliers) and save the result as JSON."""
    summary = materialize(
        wide_files.exploration_summary(Sources(spark, data_dir)["balance_history"])
    )
    write_json(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/exploration_summary.json",
        summary.first().asDict(),
    )
    return summary


def top_peak_series(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the series with the highest peaks in the historical balance file, as potential outliers."""
    return wide_files.highest_peaks(Sources(spark, data_dir)["balance_history"], n)


def source_area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the area names in the historical and recent balance files."""
    sources = Sources(spark, data_dir)
    return wide_files.area_overlap(
        sources["balance_history"], sources["balance_recent"]
    )


def source_seam_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check continuity between the historical and recent balance files."""
    sources = Sources(spark, data_dir)
    return wide_files.check_file_continuity(
        sources["balance_history"], sources["balance_recent"]
    )


def wheat_tracer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global wheat total per year across both balance files."""
    sources = Sources(spark, data_dir)
    return wide_files.yearly_food_totals(
        sources["balance_history"], sources["balance_recent"], "wheat"
    )


def top_wheat_areas(
    spark: SparkSession, data_dir: str, year: int = 2020, n: int = 5
) -> DataFrame:
    """Return the top ``n`` areas by wheat used as food in ``year``, based on the raw balance lines."""
    return balance_lines.top_areas(
        Sources(spark, data_dir)["balance_long"], "wheat", year, n
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate business keys in the long-format balance table."""
    return balance_lines.find_duplicate_keys(Sources(spark, data_dir)["balance_long"])


def rejected_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance lines excluded from the production fact table, with their rejection reasons."""
    sources = Sources(spark, data_dir)
    return balance_lines.rejected_lines(
        sources["balance_long"], materialize(source_countries(sources))
    )


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with line, area and item counts for each year."""
    return balance_lines.calendar_coverage(Sources(spark, data_dir)["balance_long"])


def approx_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of areas, items and series, per year and overall."""
    return balance_lines.estimated_coverage(Sources(spark, data_dir)["balance_long"])


def balance_row_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of balance lines for inspection."""
    lines = Sources(spark, data_dir)["balance_long"].select(
        "line_id", *LINE_KEY, "value"
    )
    return uniform_sample(lines, ["line_id"], size, seed)


def area_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest registry country for each unresolved area name."""
    sources = Sources(spark, data_dir)
    return coverage.suggest_countries(
        sources["balance_long"], sources["area_overrides"], sources["country_registry"]
    )


def dimension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries by region and products by category, and check for missing diet categories."""
    sources = Sources(spark, data_dir)
    return coverage.count_dimension_members(
        source_countries(sources), source_products(sources), sources["diet_foods"]
    )


def factor_extremes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the products with the highest and lowest CO2 per kilogram."""
    sources = Sources(spark, data_dir)
    return coverage.extreme_factors(
        sources["product_factors"], source_products(sources), n
    )


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of food quantity that has an emission factor, by category and decade."""
    return coverage.factor_coverage(open_star(spark, data_dir, with_indicators=False))


def indicator_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completeness of each indicator, overall and by country."""
    return coverage.completeness(
        indicator_series(Sources(spark, data_dir)["socio_series"])
    )


def milestone_year_pivot(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (1990, 2000, 2010, 2020)
) -> DataFrame:
    """Pivot each country's GDP, population and meat measures to one column per selected year."""
    sources = Sources(spark, data_dir)
    indicators = fill_indicator_gaps(indicator_series(sources["socio_series"]))
    meat_co2 = meat.compute_meat_co2(
        meat.deduplicate_meat_supply(sources["meat_supply"]), sources["product_factors"]
    )
    return coverage.pivot_milestone_years(
        indicators, ["pib_per_capita", "population"], years
    ).unionByName(
        coverage.pivot_milestone_years(
            meat_co2, [meat.TOTAL_QUANTITY_COLUMN, meat.TOTAL_CO2_COLUMN], years
        )
    )
