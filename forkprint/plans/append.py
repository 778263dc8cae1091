"""Incrementally load a new batch into the warehouse without modifying existing rows.

Only missing keys are inserted, dimensions before facts. The load is therefore idempotent and can be
restarted after a failure without duplicating or losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forkprint.operators.dealing import lookup_by_key, with_exists_flag
from forkprint.operators.dedupe import repeated_keys
from forkprint.runtime import materialize, run_concurrently
from forkprint.sources.tables import Sources
from forkprint.warehouse import dimensions, facts, store
from forkprint.warehouse.store import Warehouse
from forkprint.warehouse.validation import passed, validate


def append_batch(batch: DataFrame, sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Append new dimension and fact rows from a batch of balance lines, and return the inserted production facts.

    The lookups, factors and indicators come from ``sources``.
    """

    def append_dimension(
        table: str, incoming: DataFrame, id_col: str, name_col: str
    ) -> DataFrame:
        incoming = materialize(incoming)
        key_pairs = (
            incoming.select(id_col, name_col)
            .union(warehouse.read(table).select(id_col, name_col))
            .distinct()
        )
        if not repeated_keys(key_pairs, [id_col]).isEmpty():
            raise RuntimeError(
                f"A new {name_col} has the id of a stored one in {table}."
            )
        warehouse.append_missing(table, incoming, [name_col])
        return warehouse.read(table).join(incoming, id_col, "left_semi")

    def append_countries() -> None:
        incoming = dimensions.country_dimension(
            batch, sources["area_overrides"], sources["country_registry"]
        )
        countries = append_dimension(store.COUNTRIES, incoming, "country_id", "area")
        socio = dimensions.socio_dimension(sources["socio_series"], countries)
        warehouse.append_missing(store.SOCIO, socio, ["country_id", "year"])

    def append_products() -> None:
        incoming = dimensions.product_dimension(
            batch, sources["category_rules"], sources["product_factors"]
        )
        products = append_dimension(store.PRODUCTS, incoming, "product_id", "item")
        factors = facts.factor_fact(products, sources["product_factors"])
        warehouse.append_missing(store.PRODUCT_FACTORS, factors, ["product_id"])

    run_concurrently(warehouse.spark, append_countries, append_products)
    batch_facts = materialize(
        facts.production_fact(batch, warehouse.read(store.COUNTRIES))
    )
    inserted = warehouse.append_missing(store.PRODUCTION, batch_facts, facts.LINE_KEY)
    # Read from the stored fact table so that a rerun recovers from a failure between the two fact writes.
    food = warehouse.read(store.PRODUCTION).filter(col("element") == facts.FOOD)
    food = food.select(*facts.FOOTPRINT_KEY, "quantite_1000t")
    food = materialize(
        with_exists_flag(
            food, batch_facts, facts.FOOTPRINT_KEY, facts.COUNTRY_YEAR
        ).filter("present")
    )
    footprints = facts.footprint_fact(food, warehouse.read(store.PRODUCT_FACTORS))
    warehouse.append_missing(store.FOOTPRINTS, footprints, facts.FOOTPRINT_KEY)
    if not passed(validate(warehouse, row_bounds={})):
        raise RuntimeError(
            f"After the append, the facts in {warehouse.root} have orphans or repeated keys."
        )
    return inserted


def production_ledger(warehouse: Warehouse, inserted: DataFrame) -> DataFrame:
    """Return all production facts with their dimension attributes and CO2, flagging those in ``inserted``."""
    co2 = warehouse.read(store.FOOTPRINTS).select(*facts.FOOTPRINT_KEY, "co2_total_kg")
    join_keys = [*facts.FOOTPRINT_KEY, "element"]
    appended_flags = inserted.select(*join_keys, lit(True).alias("appended"))
    lookup = co2.withColumn("element", lit(facts.FOOD)).unionByName(
        appended_flags, allowMissingColumns=True
    )
    return (
        lookup_by_key(
            warehouse.read(store.PRODUCTION).drop(*facts.AREA_ITEM),
            lookup,
            join_keys,
            facts.COUNTRY_YEAR,
        )
        .join(
            warehouse.read(store.COUNTRIES).select("country_id", "area", "iso3"),
            "country_id",
        )
        .join(
            warehouse.read(store.PRODUCTS).select("product_id", "item", "category"),
            "product_id",
        )
        .join(warehouse.read(store.SOCIO), ["country_id", "year"], "left")
        .select(
            *facts.LINE_KEY,
            "quantite_1000t",
            "iso3",
            "category",
            "population",
            "co2_total_kg",
            "appended",
        )
        .fillna({"appended": False})
    )
