"""Build the factor, production and footprint fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from forkprint.functions.numbers import is_not_null_or_nan
from forkprint.functions.units import kilotonnes_to_kg
from forkprint.operators.dealing import (
    SizeEstimate,
    repartition_for_grouping,
    repartition_by_range,
    split_scan_by_period,
    join_dimension,
)
from forkprint.operators.dedupe import keep_first
from forkprint.sources.columns import find_column, numeric_column
from forkprint.vocabulary import FIRST_YEAR, LAST_YEAR
from forkprint.warehouse.dimensions import surrogate_key

FOOD = "Food"
ELEMENTS = (FOOD, "Feed")

LINE_KEY = ("area", "item", "element", "year")
FOOTPRINT_KEY = ("country_id", "year", "product_id")
AREA_ITEM = ("area", "item")
COUNTRY_YEAR = ("country_id", "year")

# The twelve factors and the substrings that identify their source columns. The last four are
# also published per 1000 kcal and per 100 g of protein, so their substrings include the unit.
FACTOR_FRAGMENTS = {
    "co2_land_use_per_kg": ("land_use_change",),
    "co2_animal_feed_per_kg": ("animal_feed",),
    "co2_farm_per_kg": ("farm",),
    "co2_processing_per_kg": ("processing",),
    "co2_transport_per_kg": ("transport",),
    "co2_packaging_per_kg": ("packging", "packaging"),
    "co2_retail_per_kg": ("retail",),
    "co2_total_per_kg": ("total_emission", "total_ghg"),
    "freshwater_per_kg": ("freshwater_withdrawals_per_kilogram",),
    "scarcity_water_per_kg": ("scarcity_weighted_water_use_per_kilogram",),
    "land_use_per_kg": ("land_use_per_kilogram",),
    "eutrophying_per_kg": ("eutrophying_emissions_per_kilogram",),
}
FACTORS = tuple(FACTOR_FRAGMENTS)

IMPACT_FACTORS = {
    "co2_total_kg": "co2_total_per_kg",
    "freshwater_total_litres": "freshwater_per_kg",
    "land_use_total_m2": "land_use_per_kg",
}
IMPACTS = tuple(IMPACT_FACTORS)
FOOTPRINT_MEASURES = ("quantite_1000t", "quantite_kg", *IMPACTS)


def get_factors_by_name(product_factors: DataFrame) -> DataFrame:
    """Return the twelve factors and ``line_id`` from the first row for each ``factor_name``."""
    factor_cols = [
        numeric_column(
            product_factors, find_column(product_factors.columns, fragments)
        ).alias(factor)
        for factor, fragments in FACTOR_FRAGMENTS.items()
    ]
    factors = product_factors.select(
        "line_id", col("food_product").alias("factor_name"), *factor_cols
    )
    return keep_first(factors.filter(isnotnull("factor_name")), ["factor_name"])


def factor_fact(products: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Return the per-kilogram factors for each matched product."""
    return products.join(get_factors_by_name(product_factors), "factor_name").select(
        "product_id", *FACTORS
    )


def filter_valid_lines(
    balances: DataFrame, elements: Sequence[str] = ELEMENTS
) -> DataFrame:
    """Keep balance rows for ``elements`` with an in-range year and no missing value, area or item."""
    return balances.filter(
        col("element").isin(*elements)
        & col("year").between(FIRST_YEAR, LAST_YEAR)
        & is_not_null_or_nan("value")
        & isnotnull("area")
        & isnotnull("item")
    ).select(*LINE_KEY, "line_id", col("value").alias("quantite_1000t"))


def dimension_id_columns() -> dict[str, Column]:
    """Return the country and product surrogate key expressions by column name."""
    return {"country_id": surrogate_key("area"), "product_id": surrogate_key("item")}


def with_dimension_ids(df: DataFrame) -> DataFrame:
    """Prepend the ``country_id`` and ``product_id`` surrogate keys."""
    return df.select(
        *(column.alias(name) for name, column in dimension_id_columns().items()), "*"
    )


def production_fact(
    balances: DataFrame, countries: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return the first valid Food or Feed quantity per country, item and year. Duplicates are never summed.

    If ``products`` is given, only those items are kept. A single shuffle both co-locates rows for deduplication
    and range-partitions them by year for writing. Skewed input is also deduplicated before that shuffle.
    """
    df = filter_valid_lines(balances)
    size_estimate = SizeEstimate.of(df, LINE_KEY)
    df = keep_first(df, LINE_KEY) if size_estimate.is_crowded else df
    if products is not None:
        df = join_dimension(df, products.select("item"), "item", "left_semi")
    df = join_dimension(df, countries.select("area"), "area", "left_semi")
    return with_dimension_ids(
        keep_first(
            repartition_by_range(df, ("year", *AREA_ITEM), size_estimate.n_rows),
            LINE_KEY,
        )
    )


def food_lines(balances: DataFrame) -> DataFrame:
    """Return valid Food rows with surrogate keys in place of names, so only numeric columns are shuffled."""
    return with_dimension_ids(filter_valid_lines(balances, [FOOD])).select(
        *FOOTPRINT_KEY, "line_id", "quantite_1000t"
    )


def food_quantities(balances: DataFrame) -> DataFrame:
    """Return the first valid Food quantity per area, year and item."""
    return keep_first(
        repartition_for_grouping(food_lines(balances), COUNTRY_YEAR), FOOTPRINT_KEY
    )


def with_impacts(quantities: DataFrame, factors: DataFrame) -> DataFrame:
    """Join quantities to their product's factors and compute impacts. Products without factors get nulls."""
    return compute_impacts(quantities.join(factors, "product_id", "left"))


def compute_impacts(df: DataFrame) -> DataFrame:
    """Add ``quantite_kg`` and the impact columns to quantities already joined with their factors."""
    quantity_kg = kilotonnes_to_kg("quantite_1000t")
    impact_cols = {
        impact: quantity_kg * col(factor) for impact, factor in IMPACT_FACTORS.items()
    }
    return df.withColumns({"quantite_kg": quantity_kg, **impact_cols})


def footprint_fact(
    food: DataFrame, factors: DataFrame, stored_by_year: bool = False
) -> DataFrame:
    """Compute CO2, freshwater and land use per country, year and product from stored ``food`` quantities.

    Rows are range-partitioned by year for writing before impacts are computed, because repeated factor values
    compress well in the shuffle. The shuffle is skipped if ``food`` is already ``stored_by_year``.
    """
    n_rows = food.count()
    food = split_scan_by_period(food, "year", n_rows) if stored_by_year else food
    impact_factors = factors.select("product_id", *IMPACT_FACTORS.values())
    joined_df = join_dimension(
        food.select(*FOOTPRINT_KEY, "quantite_1000t"),
        impact_factors,
        "product_id",
        "left",
    )
    joined_df = joined_df.select(
        *FOOTPRINT_KEY, *IMPACT_FACTORS.values(), "quantite_1000t"
    )
    partitioned_df = (
        joined_df
        if stored_by_year
        else repartition_by_range(
            joined_df, ("year", "country_id", "product_id"), n_rows
        )
    )
    return compute_impacts(partitioned_df).select(*FOOTPRINT_KEY, *FOOTPRINT_MEASURES)
