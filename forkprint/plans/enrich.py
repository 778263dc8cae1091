"""Enrichment pipeline: transform the wide-format files and downloads into the CSV exports read by the raw load."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from forkprint.enrichment import meat
from forkprint.enrichment.balances import publish_balances
from forkprint.enrichment.indicators import publish_indicators, map_areas_to_iso3
from forkprint.runtime import materialize
from forkprint.sources.meat_files import current_meat_supply, meat_records
from forkprint.sources.service_pages import country_records, get_latest_countries
from forkprint.sources.tables import Sources

REQUIRED_TABLES = (
    "balance_history",
    "balance_recent",
    "downloads",
    "area_overrides",
    "product_factors",
)
EXPORTS = ("balance_long", "socio_series", "meat_supply")


def enrich(sources: Sources, out_dir: str, use_landed_meat: bool = True) -> DataFrame:
    """Export balances, indicators and meat supply to ``out_dir``.

    Returns the row count, distinct location count and year range of each export.
    """
    sources.require(REQUIRED_TABLES)
    balances = publish_balances(
        sources["balance_history"], sources["balance_recent"], out_dir
    )
    indicators = publish_indicators(
        sources["downloads"], balances, sources["area_overrides"], out_dir
    )

    def iter_meat_sources() -> Iterator[DataFrame]:
        """Yield meat supply sources in priority order: downloaded files, the landed table, then the balances."""
        yield materialize(current_meat_supply(meat_records(sources["downloads"])))
        if use_landed_meat and "meat_supply" in sources:
            yield meat.deduplicate_meat_supply(sources["meat_supply"])
        yield _meat_from_balances(sources, balances, indicators)

    meat_supply = meat.publish_meat(
        iter_meat_sources(), sources["product_factors"], out_dir
    )
    return reduce(
        DataFrame.union,
        map(
            _summarize_export,
            EXPORTS,
            (balances, indicators, meat_supply),
            ("area", "iso3", "iso3"),
        ),
    )


def _meat_from_balances(
    sources: Sources, balances: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Derive per capita meat supply by country and year, summing over area names with the same ISO3 code."""
    registry = get_latest_countries(country_records(sources["downloads"]))
    countries = materialize(
        map_areas_to_iso3(balances, sources["area_overrides"], registry).dropna(
            subset="iso3"
        )
    )
    return (
        meat.derive_supply_from_balances(
            balances, countries, indicators.select("iso3", "year", "population")
        )
        .groupBy("iso3", "year")
        .agg(
            F.min("area").alias("entity"),
            *(F.sum(name).alias(name) for name in meat.QUANTITY_COLUMNS),
        )
    )


def _summarize_export(name: str, rows: DataFrame, place: str) -> DataFrame:
    return rows.agg(
        lit(name).alias("export_name"),
        count("*").alias("n_rows"),
        count_distinct(place).alias("n_places"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
