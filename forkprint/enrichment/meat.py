"""Per-capita meat consumption and its CO2 emissions."""

from __future__ import annotations

from collections.abc import Iterable
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, try_divide, when

from forkprint.functions.numbers import percent, sum_ignore_nulls
from forkprint.functions.text import matches_any_pattern
from forkprint.functions.units import kilotonnes_to_kg
from forkprint.operators.dedupe import keep_first
from forkprint.runtime import log, materialize, log_metrics, run_concurrently
from forkprint.sources.columns import numeric_column
from forkprint.sources.csv_files import write_csv
from forkprint.sources.meat_files import TOTAL_MEAT_COLUMN
from forkprint.sources.tables import first_non_empty
from forkprint.vocabulary import MEAT_TYPES
from forkprint.warehouse import facts

# Product name used to look up the emission factor for each meat type.
FACTOR_NAMES = {
    "beef": "Beef (beef herd)",
    "pork": "Pig Meat",
    "poultry": "Poultry Meat",
    "sheep": "Lamb & Mutton",
}
# Regexes that map balance items to meat types. The lookbehind stops "bovine meat" from matching sheep.
ITEM_PATTERNS = {
    "beef": ("bovine", "beef and veal", "meat, cattle"),
    "pork": ("pigmeat", "pig meat", "meat, pig", "pork"),
    "poultry": ("poultry meat", "meat, poultry", "meat of poultry"),
    "sheep": (
        "mutton & goat meat",
        "mutton and goat meat",
        "sheep meat",
        "meat, sheep",
        "sheep & goat meat",
        "(?<!b)ovine meat",
    ),
}

QUANTITY_COLUMNS = tuple(f"{meat}_kg_per_cap" for meat in MEAT_TYPES)
TOTAL_QUANTITY_COLUMN = "total_meat_kg_per_cap"
TOTAL_CO2_COLUMN = "total_meat_co2_per_cap"


def deduplicate_meat_supply(meat_supply: DataFrame) -> DataFrame:
    """Keep the first row per country and year of a raw meat table, dropping rows with a null key."""
    return keep_first(
        meat_supply.filter(isnotnull("iso3") & isnotnull("year")), ["iso3", "year"]
    )


def derive_supply_from_balances(
    balances: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Derive per-capita meat supply by type, area and year, as a fallback when no meat source is available."""
    meat_balances = balances.filter(
        matches_any_pattern(
            "item", (p for patterns in ITEM_PATTERNS.values() for p in patterns)
        )
    )
    quantity_aggs = [
        F.sum(when(matches_any_pattern("item", patterns), col("quantite_1000t"))).alias(
            meat
        )
        for meat, patterns in ITEM_PATTERNS.items()
    ]
    per_capita_cols = [
        try_divide(kilotonnes_to_kg(meat), "population").alias(f"{meat}_kg_per_cap")
        for meat in MEAT_TYPES
    ]
    return (
        keep_first(
            facts.filter_valid_lines(meat_balances, [facts.FOOD]), facts.LINE_KEY
        )
        .groupBy("area", "year")
        .agg(*quantity_aggs)
        .join(countries.select("area", "iso3"), "area")
        .join(indicators, ["iso3", "year"], "left")
        .select("area", "year", "iso3", *per_capita_cols)
    )


def get_emission_factors(product_factors: DataFrame) -> dict[str, float | None]:
    """Return kg of CO2 per kg for each meat type, or ``None`` where the factor is missing."""
    meat_factors = facts.get_factors_by_name(product_factors).filter(
        col("factor_name").isin(*FACTOR_NAMES.values())
    )
    factors_by_name = dict(
        meat_factors.select("factor_name", "co2_total_per_kg").collect()
    )
    missing = [
        name for name in FACTOR_NAMES.values() if factors_by_name.get(name) is None
    ]
    if missing:
        log.warning("No emission factor for %s", ", ".join(missing))
    return {meat: factors_by_name.get(name) for meat, name in FACTOR_NAMES.items()}


def compute_meat_co2(supply: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Compute per-capita quantity and CO2, by type and in total. Rows with no breakdown by type use the mean factor."""
    factors = get_emission_factors(product_factors)
    known_factors = [factor for factor in factors.values() if factor is not None]
    mean_factor = fmean(known_factors) if known_factors else None
    numeric_cols = [
        numeric_column(supply, name if name in supply.columns else None).alias(name)
        for name in (*QUANTITY_COLUMNS, TOTAL_MEAT_COLUMN)
    ]
    co2_cols = {
        f"{meat}_co2_per_cap": col(f"{meat}_kg_per_cap") * lit(factors[meat])
        for meat in MEAT_TYPES
    }
    has_breakdown = coalesce(*QUANTITY_COLUMNS).isNotNull()
    return supply.select("iso3", "year", "entity", *numeric_cols).select(
        "iso3",
        "year",
        "entity",
        *QUANTITY_COLUMNS,
        coalesce(sum_ignore_nulls(*QUANTITY_COLUMNS), TOTAL_MEAT_COLUMN).alias(
            TOTAL_QUANTITY_COLUMN
        ),
        *(value.alias(name) for name, value in co2_cols.items()),
        when(has_breakdown, sum_ignore_nulls(*co2_cols.values()))
        .otherwise(col(TOTAL_MEAT_COLUMN) * lit(mean_factor))
        .alias(TOTAL_CO2_COLUMN),
    )


def publish_meat(
    candidates: Iterable[DataFrame], product_factors: DataFrame, out_dir: str
) -> DataFrame:
    """Compute the meat footprint from the first non-empty candidate, write it as CSV and return it."""
    footprint = materialize(
        compute_meat_co2(first_non_empty(candidates), product_factors)
    )
    fill_rates = {name: percent(count(name), count("*")) for name in footprint.columns}
    run_concurrently(
        footprint.sparkSession,
        lambda: write_csv(footprint, f"{out_dir}/meat_supply.csv"),
        lambda: log_metrics(
            "Filled share of the meat columns (%)", footprint, **fill_rates
        ),
    )
    return footprint
