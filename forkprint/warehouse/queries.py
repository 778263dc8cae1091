"""Build individual warehouse tables from a directory of source tables.

Each table is written to the warehouse at ``out_dir``, along with the dimensions it depends on, and
returned with natural keys in place of surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkprint.runtime import materialize, resolve_output_dir, run_concurrently
from forkprint.sources.tables import Sources
from forkprint.vocabulary import INDICATORS
from forkprint.warehouse import facts, load, store
from forkprint.warehouse.release import annotate_merge_changes, merge_release
from forkprint.warehouse.store import Warehouse, open_star


def _open(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Sources, Warehouse]:
    return Sources(spark, data_dir), Warehouse(
        spark, resolve_output_dir(spark, out_dir)
    )


def build_dim_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the country dimension: reported areas that are countries, with ISO codes and region."""
    return load.load_countries(*_open(spark, data_dir, out_dir))


def build_dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the product dimension: reported items with food category and best-matching factor name."""
    return load.load_products(*_open(spark, data_dir, out_dir))


def build_dim_socio(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the socio-economic dimension: GDP, urbanisation, population and farmland per country and year."""
    sources, warehouse = _open(spark, data_dir, out_dir)
    countries = load.load_countries(sources, warehouse)
    return (
        load.load_socio(sources, warehouse)
        .join(countries, "country_id")
        .select("area", "year", "iso3", *INDICATORS)
    )


def build_fact_factor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the factor fact table: twelve per-kilogram environmental factors for each matched item."""
    sources, warehouse = _open(spark, data_dir, out_dir)
    products = load.load_products(sources, warehouse)
    factors = load.load_factors(sources, warehouse)
    return factors.join(products, "product_id").select(
        "item", "factor_name", *facts.FACTORS
    )


def build_fact_production(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the production fact table: one Food or Feed quantity per country, item and year."""
    sources, warehouse = _open(spark, data_dir, out_dir)
    load.load_countries(sources, warehouse)
    return load.load_production(sources, warehouse).drop("country_id", "product_id")


def build_fact_footprint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the footprint fact table: CO2, freshwater and land use of food per country, year and item."""
    sources, warehouse = _open(spark, data_dir, out_dir)

    def load_products_and_factors() -> None:
        load.load_products(sources, warehouse)
        load.load_factors(sources, warehouse)

    countries, _ = run_concurrently(
        spark,
        lambda: load.load_countries(sources, warehouse),
        load_products_and_factors,
    )
    food = materialize(
        facts.food_quantities(sources["balance_long"]).join(
            countries, "country_id", "left_semi"
        )
    )
    return (
        load.load_footprints(food, warehouse, stored_by_year=False)
        .join(countries, "country_id")
        .join(warehouse.read(store.PRODUCTS), "product_id")
        .select("area", "year", "item", *facts.FOOTPRINT_MEASURES)
    )


def footprint_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return footprints denormalized with their country, year, product and socio-economic attributes."""
    return open_star(spark, data_dir).view()


def release_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest bulk release into the production fact table and return every row with its merge action."""
    sources, warehouse = _open(spark, data_dir, out_dir)
    if not warehouse.holds(store.PRODUCTION):
        load.load_countries(sources, warehouse)
        load.load_production(sources, warehouse)
    changes = merge_release(sources["balance_recent"], warehouse)
    return annotate_merge_changes(warehouse.read(store.PRODUCTION), changes)
