"""Two hypotheses on diets, each tested by comparing the quartiles of an indicator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from forkprint.analytics.countries import sum_animal_co2, sum_co2
from forkprint.functions.numbers import round_for_comparison, percent_or_zero
from forkprint.functions.text import matches_any_pattern
from forkprint.functions.units import kilotonnes_to_kg
from forkprint.operators.quantiles import describe, quartile_edges, with_quartile
from forkprint.operators.small_results import with_scalar_columns
from forkprint.operators.statistics import kruskal_wallis, spearman
from forkprint.runtime import materialize, run_concurrently
from forkprint.warehouse.star import Star, is_valid_footprint

# Substrings that identify a meat category.
MEAT_CATEGORY_FRAGMENTS = ("meat", "viand", "animal")


def animal_share_by_wealth(star: Star) -> DataFrame:
    """Test whether animal products make up a larger share of food CO2 in richer countries.

    GDP quartiles are defined over item-level rows, so each country-year is weighted by its item
    count. The shares are then compared at the country-year level.
    """
    sum_cols = ("co2_total", "co2_animal", "n_items")
    area_totals = star.totals(
        sum_co2(),
        sum_animal_co2(),
        count("*").alias("n_items"),
        where=is_valid_footprint(),
    )
    country_totals = area_totals.groupBy("iso3", "year").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    observations = materialize(
        star.with_indicators(country_totals)
        .filter(isnotnull("pib_per_capita"))
        .select(
            "pib_per_capita",
            "n_items",
            percent_or_zero("co2_animal", "co2_total").alias("pct_animal"),
        )
    )
    edges = quartile_edges(observations, "pib_per_capita", col("n_items"))
    binned = with_quartile(observations, "pib_per_capita", edges)
    return _compare_quartiles(
        binned, "pct_animal", ranked_by=round_for_comparison("pct_animal")
    )


def meat_by_urbanisation(star: Star) -> DataFrame:
    """Test whether more urbanised countries consume more meat per capita."""
    is_meat = is_valid_footprint() & matches_any_pattern(
        "category", MEAT_CATEGORY_FRAGMENTS
    )
    observations = materialize(
        star.with_indicators(
            star.totals(F.sum("quantite_1000t").alias("meat"), where=is_meat)
        )
        .filter(
            isnotnull("region")
            & isnotnull("taux_urbanisation")
            & (col("population") > 0)
        )
        .select(
            "taux_urbanisation",
            (kilotonnes_to_kg("meat") / col("population")).alias("meat_kg"),
        )
    )

    def compare_groups() -> DataFrame:
        edges = quartile_edges(observations, "taux_urbanisation")
        return _compare_quartiles(
            with_quartile(observations, "taux_urbanisation", edges),
            "meat_kg",
            col("meat_kg"),
        )

    def compute_correlation() -> DataFrame:
        return materialize(
            spearman(observations, [("taux_urbanisation", "meat_kg")]).select(
                col("r").alias("rho")
            )
        )

    return with_scalar_columns(
        *run_concurrently(star.spark, compare_groups, compute_correlation)
    )


def _compare_quartiles(
    binned: DataFrame, value_col: str, ranked_by: Column
) -> DataFrame:
    """Return the median of ``value_col`` per quartile, with the overall Kruskal-Wallis result on every row."""
    summary, test_result = run_concurrently(
        binned.sparkSession,
        lambda: describe(binned, [value_col], ["quartile", "upper_edge"]),
        lambda: kruskal_wallis(
            binned.withColumn(value_col, ranked_by), value_col, "quartile"
        ),
    )
    medians = summary.select(
        "quartile",
        "upper_edge",
        col("n_values").alias("n_obs"),
        col("median_value").alias(f"median_{value_col}"),
    )
    return with_scalar_columns(
        medians, test_result.select(col("statistic").alias("kruskal_h"), "p_value")
    )
