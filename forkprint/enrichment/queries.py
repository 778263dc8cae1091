"""Entry points that run the enrichment steps on a directory of source tables. Exports are written to ``out_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forkprint.enrichment import balances, indicators, meat
from forkprint.runtime import materialize, resolve_output_dir
from forkprint.sources import service_pages
from forkprint.sources.tables import Sources
from forkprint.warehouse.dimensions import indicator_series, indicators_by_code
from forkprint.warehouse.star import source_countries


def balance_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the two wide balance files into one long table, deduplicated by key."""
    sources = Sources(spark, data_dir)
    history = sources["balance_history"]
    recent = sources["balance_recent"]
    return balances.publish_balances(
        history, recent, resolve_output_dir(spark, out_dir)
    )


def area_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reported area to the indicator service's ISO3 code and flag unmatched areas."""
    sources = Sources(spark, data_dir)
    service_countries = service_pages.get_latest_countries(
        service_pages.country_records(sources["downloads"])
    )
    area_codes = indicators.map_areas_to_iso3(
        sources["balance_long"], sources["area_overrides"], service_countries
    )
    return indicators.with_status_share(area_codes)


def indicator_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the downloaded indicators to wide format, add names and fill interior gaps."""
    sources = Sources(spark, data_dir)
    return indicators.publish_indicators(
        sources["downloads"],
        sources["balance_long"],
        sources["area_overrides"],
        resolve_output_dir(spark, out_dir),
    )


def socio_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps in the raw indicator series."""
    return indicators.fill_indicator_gaps(
        indicator_series(Sources(spark, data_dir)["socio_series"])
    )


def meat_footprint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[str] = ("meat_supply",),
) -> DataFrame:
    """Compute per-capita CO2 from meat consumption, using the first existing, non-empty table in ``candidates``."""
    sources = Sources(spark, data_dir)
    supplies = (
        meat.deduplicate_meat_supply(sources[table])
        for table in candidates
        if table in sources
    )
    return meat.publish_meat(
        supplies, sources["product_factors"], resolve_output_dir(spark, out_dir)
    )


def meat_from_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-capita meat supply by type from the food balances and population."""
    sources = Sources(spark, data_dir)
    countries = materialize(source_countries(sources))
    return meat.derive_supply_from_balances(
        sources["balance_long"], countries, indicators_by_code(sources["socio_series"])
    )
