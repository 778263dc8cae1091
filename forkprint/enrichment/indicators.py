"""Build a gap-filled indicator table from downloaded API pages for the countries in the balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from forkprint.functions.numbers import percent
from forkprint.functions.text import normalize_name
from forkprint.operators.dealing import repartition_for_grouping
from forkprint.operators.reshape import pivot_to_columns
from forkprint.operators.series import interpolate_nulls
from forkprint.runtime import materialize, log_metrics, run_concurrently
from forkprint.sources import service_pages
from forkprint.sources.csv_files import write_csv
from forkprint.vocabulary import INDICATORS
from forkprint.warehouse.dimensions import distinct_names, with_override

MATCH_STATUSES = ("override", "excluded", "matched", "unmatched")


def map_areas_to_iso3(
    balances: DataFrame, overrides: DataFrame, api_countries: DataFrame
) -> DataFrame:
    """Map each area in the balances to the indicator API's ``iso3``, recording the match type in ``status``."""
    iso3_by_name = (
        api_countries.select(normalize_name("listed_name").alias("name"), "iso3")
        .groupBy("name")
        .agg(F.min("iso3").alias("listed_iso3"))
    )
    is_overridden = col("overridden")
    status = (
        when(isnotnull("override_iso3"), "override")
        .when(is_overridden, "excluded")
        .when(isnotnull("listed_iso3"), "matched")
        .otherwise("unmatched")
    )
    return (
        with_override(distinct_names(balances, "area"), overrides)
        .withColumn("name", normalize_name("area"))
        .join(iso3_by_name, "name", "left")
        .select(
            "area",
            when(is_overridden, col("override_iso3"))
            .otherwise(col("listed_iso3"))
            .alias("iso3"),
            status.alias("status"),
        )
    )


def with_status_share(area_mapping: DataFrame) -> DataFrame:
    """Add ``status_pct``, the percentage of all areas that have the row's status."""
    area_mapping = materialize(area_mapping)
    shares = array(
        *(
            percent(count_if(col("status") == status), count("*"))
            for status in MATCH_STATUSES
        )
    )
    share_by_status = area_mapping.agg(
        map_from_arrays(lit(list(MATCH_STATUSES)), shares)
    ).scalar()
    return area_mapping.withColumn("status_pct", share_by_status[col("status")])


def build_indicator_table(
    downloads: DataFrame, balances: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Pivot the four downloaded indicators to one row per ``iso3`` and year, for the countries in the balances."""
    api_countries = materialize(
        service_pages.get_latest_countries(service_pages.country_records(downloads))
    )
    country_lookup = (
        map_areas_to_iso3(balances, overrides, api_countries)
        .groupBy("iso3")
        .agg(F.min("area").alias("area"))
        .join(api_countries.select("iso3", "region_wb"), "iso3", "left")
    )
    observations = service_pages.current_observations(
        service_pages.indicator_records(downloads)
    )
    wide = pivot_to_columns(
        observations,
        ["iso3", "year"],
        "indicator",
        "value",
        {name: name for name in INDICATORS},
    )
    return wide.join(country_lookup, "iso3").select(
        "iso3", "area", "region_wb", "year", *INDICATORS
    )


def fill_indicator_gaps(indicators: DataFrame) -> DataFrame:
    """Interpolate interior nulls in each country's four indicator series."""
    return interpolate_nulls(
        repartition_for_grouping(indicators, ["iso3"]), ["iso3"], "year", INDICATORS
    )


def publish_indicators(
    downloads: DataFrame, balances: DataFrame, overrides: DataFrame, out_dir: str
) -> DataFrame:
    """Export the indicator table as CSV before and after gap filling, and return the filled table."""
    spark = downloads.sparkSession
    unfilled = materialize(build_indicator_table(downloads, balances, overrides))
    filled = materialize(fill_indicator_gaps(unfilled))
    null_counts = {name: count_if(isnull(name)) for name in INDICATORS}
    run_concurrently(
        spark,
        lambda: write_csv(unfilled, f"{out_dir}/socio_series_unfilled.csv"),
        lambda: write_csv(filled, f"{out_dir}/socio_series.csv"),
        lambda: log_metrics("Nulls before filling", unfilled, **null_counts),
        lambda: log_metrics("Nulls after filling", filled, **null_counts),
    )
    return filled
