"""Warehouse load steps. Each overwrites one table, logs any metrics and returns the stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, try_divide

from forkprint.runtime import materialize, log_metrics
from forkprint.sources.json_files import write_json
from forkprint.sources.tables import Sources
from forkprint.warehouse import dimensions, facts, store
from forkprint.warehouse.star import source_products
from forkprint.warehouse.store import Warehouse


def load_countries(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Load the country dimension."""
    areas = materialize(
        dimensions.reported_areas(
            sources["balance_long"],
            sources["area_overrides"],
            sources["country_registry"],
        )
    )
    log_metrics(
        "Areas",
        areas,
        kept=count("iso3"),
        with_region=count("region"),
        dropped=count_if(isnull("iso3")),
    )
    return warehouse.write(store.COUNTRIES, areas.filter(isnotnull("iso3")))


def load_calendar(warehouse: Warehouse) -> DataFrame:
    """Load the calendar dimension."""
    return warehouse.write(
        store.CALENDAR, dimensions.calendar_dimension(warehouse.spark)
    )


def load_products(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Load the product dimension."""
    products = warehouse.write(store.PRODUCTS, source_products(sources))
    n_high_quality = count_if(col("match_quality") == "high")
    log_metrics(
        "Products",
        products,
        items=count("*"),
        matched=count("factor_name"),
        high_quality=n_high_quality,
    )
    return products


def load_socio(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Load the socio-economic dimension for the stored countries."""
    socio = dimensions.socio_dimension(
        sources["socio_series"], warehouse.read(store.COUNTRIES)
    )
    return warehouse.write(store.SOCIO, socio)


def load_factors(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Load the factor fact table for the stored products."""
    factors = facts.factor_fact(
        warehouse.read(store.PRODUCTS), sources["product_factors"]
    )
    return warehouse.write(store.PRODUCT_FACTORS, factors)


def load_production(
    sources: Sources, warehouse: Warehouse, products: DataFrame | None = None
) -> DataFrame:
    """Load the production fact table for the stored countries, optionally filtered to ``products``."""
    production = facts.production_fact(
        sources["balance_long"], warehouse.read(store.COUNTRIES), products
    )
    return warehouse.write(store.PRODUCTION, production, laid_out=True)


def load_footprints(
    food: DataFrame, warehouse: Warehouse, stored_by_year: bool = True
) -> DataFrame:
    """Load the footprint fact table from ``food`` quantities and stored factors, and write a metrics sidecar file."""
    fact_df = facts.footprint_fact(
        food, warehouse.read(store.PRODUCT_FACTORS), stored_by_year
    )
    footprints = warehouse.write(store.FOOTPRINTS, fact_df, laid_out=True)

    def count_distinct(col_name: str) -> Column:
        """Count distinct values in a separate scalar subquery.

        Country-product pairs are unique within a year partition, so a combined partial aggregation would not reduce rows.
        """
        return footprints.agg(F.count_distinct(col_name)).scalar()

    metrics = log_metrics(
        "Footprints",
        footprints,
        n_rows=count("*"),
        countries=count_distinct("country_id"),
        years=count_distinct("year"),
        items=count_distinct("product_id"),
        share_with_co2=try_divide(count("co2_total_kg"), count("*")),
    )
    write_json(
        warehouse.spark, f"{warehouse.path(store.FOOTPRINTS)}/_figures.json", metrics
    )
    return footprints
