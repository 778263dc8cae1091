"""Load the landed sources into a validated star schema.

Each step overwrites its table from upstream tables, and surrogate keys depend only on names. The load
is therefore idempotent and can be restarted after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)

from forkprint.operators.reshape import year_columns
from forkprint.runtime import materialize, run_concurrently
from forkprint.sources.lake import RAW_TABLES, copy_sources
from forkprint.sources.tables import Sources
from forkprint.warehouse import facts, load, store
from forkprint.warehouse.dimensions import product_dimension
from forkprint.warehouse.release import merge_release
from forkprint.warehouse.star import source_countries
from forkprint.warehouse.store import Warehouse
from forkprint.warehouse.validation import ROW_BOUNDS, Bounds, Check, passed, validate

STEP_GROUPS = ("all", "dwh", "facts")
LOOKUP_TABLES = ("area_overrides", "country_registry", "category_rules")


def rebuild(
    sources: Sources,
    warehouse: Warehouse,
    steps: str = "all",
    row_bounds: Mapping[str, Bounds] = ROW_BOUNDS,
) -> list[Check]:
    """Run the selected load steps and return the validation results.

    ``all`` starts from the landed sources, ``dwh`` from the existing raw layer, and ``facts`` also
    reuses the existing dimensions. The manually maintained lookup tables always come from ``sources``.
    """
    if steps not in STEP_GROUPS:
        raise ValueError(f"steps must be one of {STEP_GROUPS}, not {steps!r}")
    if steps == "all":
        sources.require((*RAW_TABLES, *LOOKUP_TABLES))
        copy_sources(sources, warehouse.raw_folder)
    raw = Sources(
        sources.spark,
        warehouse.raw_folder,
        {table: sources.path(table) for table in LOOKUP_TABLES},
    )
    if steps != "facts":
        load_dimensions(raw, warehouse)
    load_facts(raw, warehouse)
    return validate(warehouse, row_bounds)


def load_dimensions(raw: Sources, warehouse: Warehouse) -> None:
    """Overwrite the four dimension tables."""
    raw.require(("balance_long", "product_factors", "socio_series", *LOOKUP_TABLES))

    def load_geography() -> None:
        load.load_countries(raw, warehouse)
        load.load_socio(raw, warehouse)

    run_concurrently(
        raw.spark,
        load_geography,
        lambda: load.load_products(raw, warehouse),
        lambda: load.load_calendar(warehouse),
    )


def load_facts(raw: Sources, warehouse: Warehouse) -> None:
    """Overwrite the three fact tables, keeping only countries and products in the existing dimensions."""
    raw.require(("balance_long", "product_factors"))
    products = warehouse.read(store.PRODUCTS)
    production, _ = run_concurrently(
        raw.spark,
        lambda: load.load_production(raw, warehouse, products),
        lambda: load.load_factors(raw, warehouse),
    )
    load.load_footprints(production.filter(col("element") == facts.FOOD), warehouse)


def apply_release(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Upsert ``balance_recent`` into the production fact table, update related tables and return the changes.

    New items are added to the product and factor tables, and footprints are recomputed for the years
    in the release. Earlier years are left unchanged.
    """
    release = sources["balance_recent"]
    changes = merge_release(release, warehouse)
    production = warehouse.read(store.PRODUCTION).filter(
        col("year").isin(*year_columns(release).values())
    )
    new_items = (
        production.select("item")
        .distinct()
        .join(warehouse.read(store.PRODUCTS), "item", "left_anti")
    )
    new_products = product_dimension(
        new_items, sources["category_rules"], sources["product_factors"]
    )
    warehouse.append_missing(store.PRODUCTS, new_products, ["item"])
    factors = load.load_factors(sources, warehouse)
    footprints = facts.footprint_fact(
        production.filter(col("element") == facts.FOOD), factors, stored_by_year=True
    )
    warehouse.yearly(store.FOOTPRINTS).without_shuffle().replace_folders(footprints)
    return changes


def release_report(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Run :func:`apply_release` and report insert and update counts and CO2 before and after, per changed year."""

    def sum_co2_by_year(alias: str) -> DataFrame:
        return (
            warehouse.read(store.FOOTPRINTS)
            .groupBy("year")
            .agg(F.sum("co2_total_kg").alias(alias))
        )

    co2_before = materialize(sum_co2_by_year("co2_before_kg"))
    counts = (
        count_if(col("action") == action).alias(f"n_{action}")
        for action in ("inserted", "updated")
    )
    changes = apply_release(sources, warehouse).groupBy("year").agg(*counts)
    return changes.join(co2_before, "year", "left").join(
        sum_co2_by_year("co2_after_kg"), "year", "left"
    )


def reload_facts(raw: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact tables from newer raw data, validate their keys and return :func:`yearly_load_report`."""
    _, countries = run_concurrently(
        raw.spark,
        lambda: load_facts(raw, warehouse),
        lambda: materialize(source_countries(raw)),
    )
    if not passed(validate(warehouse, row_bounds={})):
        raise RuntimeError(
            f"The reloaded facts in {warehouse.root} have orphans or repeated keys."
        )
    return yearly_load_report(raw["balance_long"], countries, warehouse)


def yearly_load_report(
    balances: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Report fact row counts, total CO2 and excluded rows by year.

    ``n_left_out`` counts the rows for the current ``countries`` that have no match in the stored dimensions.
    """

    def read_dimension_keys(table: str, key: str) -> DataFrame:
        return warehouse.read(table).select(key, lit(True).alias(f"known_{key}"))

    unmatched_counts = (
        facts.with_dimension_ids(facts.filter_valid_lines(balances))
        .join(read_dimension_keys(store.COUNTRIES, "country_id"), "country_id", "left")
        .join(read_dimension_keys(store.PRODUCTS, "product_id"), "product_id", "left")
        .filter(isnull("known_country_id") | isnull("known_product_id"))
        .groupBy("area", "year")
        .agg(count_distinct("item", "element").alias("n_left_out"))
        .join(countries.select("area"), "area")
    )
    combined = (
        warehouse.read(store.PRODUCTION)
        .select("year", lit(1).alias("n_production"))
        .unionByName(
            warehouse.read(store.FOOTPRINTS).withColumn("n_footprint", lit(1)),
            allowMissingColumns=True,
        )
        .unionByName(unmatched_counts, allowMissingColumns=True)
    )
    return combined.groupBy("year").agg(
        count("n_production").alias("n_production"),
        count("n_footprint").alias("n_footprint"),
        F.sum("co2_total_kg").alias("co2_total_kg"),
        coalesce(F.sum("n_left_out"), lit(0)).alias("n_left_out"),
    )
