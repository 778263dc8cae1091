"""Reports on name matching coverage and indicator completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forkprint.functions.numbers import decade, is_not_null_or_nan, percent
from forkprint.operators.ordering import top_n
from forkprint.operators.reshape import pivot_to_columns
from forkprint.operators.similarity import best_match
from forkprint.runtime import log, materialize
from forkprint.vocabulary import INDICATORS
from forkprint.warehouse.dimensions import distinct_names, resolve_areas
from forkprint.warehouse.facts import get_factors_by_name
from forkprint.warehouse.star import Star

MIN_SUGGESTION_SCORE = 80
NO_REGION = "Non mappé"


def suggest_countries(
    balances: DataFrame, overrides: DataFrame, registry: DataFrame
) -> DataFrame:
    """Fuzzy-match each unresolved area to the closest registry country, as a candidate for a new override."""
    resolved = resolve_areas(distinct_names(balances, "area"), overrides, registry)
    unresolved = resolved.filter(isnull("method")).select("area")
    return (
        best_match(
            unresolved, "area", registry, "short_name", "iso3", MIN_SUGGESTION_SCORE
        )
        .join(registry, "iso3", "left")
        .select("area", "iso3", "short_name", floor("score").cast("int").alias("score"))
    )


def count_dimension_members(
    countries: DataFrame, products: DataFrame, diet_foods: DataFrame
) -> DataFrame:
    """Count countries per region and products per category, including diet categories with no products."""
    regions = countries.groupBy(coalesce("region", lit(NO_REGION)).alias("label")).agg(
        lit("region").alias("dimension"), count("*").alias("n_members")
    )
    categories = (
        products.select("category", "item", "factor_name")
        .unionByName(diet_foods.select("category", "food"), allowMissingColumns=True)
        .groupBy(col("category").alias("label"))
        .agg(
            lit("category").alias("dimension"),
            count("item").alias("n_members"),
            count("factor_name").alias("n_matched"),
            (count("food") > 0).alias("used_by_diets"),
        )
    )
    member_counts = materialize(
        categories.unionByName(regions, allowMissingColumns=True)
    )
    missing_categories = sorted(
        row.label for row in member_counts.filter(col("n_members") == 0).collect()
    )
    if missing_categories:
        log.warning(
            "Diet categories that the warehouse lacks: %s",
            ", ".join(missing_categories),
        )
    return member_counts.select(
        "dimension", "label", "n_members", "n_matched", "used_by_diets"
    )


def extreme_factors(
    product_factors: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` highest and lowest emission factors, with the number of items mapped to each."""
    valid_factors = product_factors.filter(
        is_not_null_or_nan("total_emissions")
    ).select("line_id", "food_product", "total_emissions")
    highest, lowest = (
        top_n(valid_factors, n, [order, "line_id"], "side_rank").withColumn(
            "side", lit(side)
        )
        for side, order in (
            ("highest", desc("total_emissions")),
            ("lowest", asc("total_emissions")),
        )
    )
    item_counts = (
        products.groupBy("factor_name")
        .agg(count("*").alias("n_items"))
        .join(
            get_factors_by_name(product_factors).select("factor_name", "line_id"),
            "factor_name",
        )
    )
    return (
        highest.union(lowest)
        .join(item_counts, "line_id", "left")
        .select(
            "side",
            "side_rank",
            *valid_factors.columns,
            coalesce("n_items", lit(0)).alias("n_items"),
        )
    )


def factor_coverage(star: Star) -> DataFrame:
    """Compute emission factor coverage per category and decade. Food with no factor is excluded from all CO2 totals."""
    quantity = col("quantite_1000t")
    has_factor = isnotnull("co2_total_kg")
    return (
        star.items()
        .filter(quantity > 0)
        .groupBy("category", decade("year").alias("decade"))
        .agg(
            F.sum(quantity).alias("quantite_1000t"),
            percent(count_if(has_factor), count("*")).alias("rated_rows_pct"),
            percent(
                F.sum(when(has_factor, quantity).otherwise(0)), F.sum(quantity)
            ).alias("rated_quantity_pct"),
        )
    )


def completeness(series: DataFrame) -> DataFrame:
    """Compute each indicator's non-null rate and the number of countries with complete, partial or no data."""
    non_null_counts = [count(name).alias(name) for name in INDICATORS]
    counts_by_country = series.groupBy("iso3").agg(
        count("*").alias("n_rows"), *non_null_counts
    )
    metrics = [
        struct(
            lit(name).alias("indicator"),
            coalesce(F.sum(name), lit(0)).alias("n_values"),
            percent(F.sum(name), F.sum("n_rows")).alias("filled_pct"),
            count_if(col(name) == col("n_rows")).alias("n_complete"),
            count_if(col(name).between(1, col("n_rows") - 1)).alias("n_partial"),
            count_if(col(name) == 0).alias("n_empty"),
        )
        for name in INDICATORS
    ]
    return counts_by_country.agg(array(*metrics).alias("figures")).select(
        inline("figures")
    )


def pivot_milestone_years(
    series: DataFrame, measures: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Pivot each country's ``measures`` to one column per selected year, for spot checks against reference values."""
    long_df = series.unpivot(["iso3", "year"], list(measures), "measure", "value")
    return pivot_to_columns(
        long_df,
        ["measure", "iso3"],
        "year",
        "value",
        {year: f"y{year}" for year in years},
    )
