"""Query entry points that parse the downloads in a directory of source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forkprint.runtime import materialize, resolve_output_dir
from forkprint.sources import meat_files, service_pages
from forkprint.sources.downloads import report_empty_downloads
from forkprint.sources.tables import Sources


def _parse_and_materialize(
    spark: SparkSession,
    data_dir: str,
    parse: Callable[[DataFrame], DataFrame],
    report_name: str,
    out_dir: str | None,
) -> DataFrame:
    records = materialize(parse(Sources(spark, data_dir)["downloads"]))
    report_empty_downloads(
        records, f"{resolve_output_dir(spark, out_dir)}/{report_name}"
    )
    return records


def country_list_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the indicator service's latest country list."""
    records = _parse_and_materialize(
        spark, data_dir, service_pages.country_records, "empty_country_pages", out_dir
    )
    return service_pages.get_latest_countries(records)


def indicator_records_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest value per indicator, country and year across all downloaded pages."""
    records = _parse_and_materialize(
        spark,
        data_dir,
        service_pages.indicator_records,
        "empty_indicator_pages",
        out_dir,
    )
    return service_pages.current_observations(records)


def meat_files_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the downloaded meat files into a single typed table."""
    records = _parse_and_materialize(
        spark, data_dir, meat_files.meat_records, "empty_meat_files", out_dir
    )
    return meat_files.current_meat_supply(records)
