"""The country-year panel and the statistics computed on it.

Several functions scan the panel more than once, so materialize it before passing it in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, log1p

from forkprint.analytics.countries import co2_per_capita, sum_co2
from forkprint.operators.ordering import place
from forkprint.operators.quantiles import QUARTILES, describe
from forkprint.operators.scaling import Scaling, with_pca_scores, principal_components
from forkprint.operators.small_results import literal_table
from forkprint.operators.statistics import (
    anova,
    kruskal_wallis,
    pearson,
    spearman,
    with_significance,
)
from forkprint.runtime import materialize
from forkprint.vocabulary import INDICATORS
from forkprint.warehouse.star import Star, is_valid_footprint

SIGNIFICANCE_LEVEL = 0.05
REGIONAL_SINCE = 2000
RECENT_SINCE = 2010
COMPONENT_FEATURES = ("co2_per_capita", *INDICATORS)


def build_panel(star: Star) -> DataFrame:
    """Build the panel of area-years that have a region, all four indicators and positive CO2 per capita."""
    totals = star.totals(
        sum_co2(),
        F.sum("quantite_1000t").alias("production_total"),
        where=is_valid_footprint(),
    )
    return (
        star.with_indicators(totals)
        .dropna(subset=["region", *INDICATORS])
        .select(
            "area",
            "year",
            "iso3",
            "region",
            *INDICATORS,
            "co2_total",
            "production_total",
            co2_per_capita(),
        )
        .filter(col("co2_per_capita") > 0)
    )


def gdp_correlation(panel: DataFrame) -> DataFrame:
    """Compute the log-scale Pearson and the Spearman correlation between per-capita GDP and food CO2."""
    pair = ("pib_per_capita", "co2_per_capita")
    log_pearson = pearson(
        panel.select(*(log1p(name).alias(name) for name in pair)), [pair]
    )
    correlations = log_pearson.withColumn("method", lit("pearson_log")).unionByName(
        spearman(panel, [pair]).withColumn("method", lit("spearman"))
    )
    return with_significance(correlations).select("method", "n_rows", "r", "p_value")


def region_tests(panel: DataFrame) -> DataFrame:
    """Test whether CO2 per capita differs between regions, using ANOVA and Kruskal-Wallis."""
    anova_result, kruskal_result = (
        test_fn(panel, "co2_per_capita", "region").select(
            lit(name).alias("test_name"), "*"
        )
        for name, test_fn in (("anova", anova), ("kruskal", kruskal_wallis))
    )
    return anova_result.unionByName(kruskal_result).withColumn(
        "significant", col("p_value") < SIGNIFICANCE_LEVEL
    )


def regional_quartiles(panel: DataFrame, since: int = REGIONAL_SINCE) -> DataFrame:
    """Compute regional quartiles of CO2 per capita from year ``since`` onwards, and rank regions by median."""
    recent = materialize(
        panel.filter(col("year") >= since).select("region", "co2_per_capita")
    )
    return describe(recent, ["co2_per_capita"], ["region"]).select(
        "region",
        col("n_values").alias("n_rows"),
        *QUARTILES,
        place(desc("median_value"), "region").alias("region_rank"),
    )


def recent_means(panel: DataFrame, since: int = RECENT_SINCE) -> DataFrame:
    """Compute each area's unweighted mean CO2 per capita from year ``since`` onwards."""
    return (
        panel.filter(col("year") >= since)
        .groupBy("area", "iso3")
        .agg(
            count("*").alias("n_years"),
            avg("co2_per_capita").alias("mean_co2_per_capita"),
        )
    )


def component_loadings(panel: DataFrame) -> DataFrame:
    """Return the feature loadings and explained variance ratios of the first two principal components."""
    components = principal_components(panel, Scaling.fit(panel, COMPONENT_FEATURES))
    rows = [
        (index, feature, loading, component.variance_ratio)
        for index, component in enumerate(components, 1)
        for feature, loading in component.loadings.items()
    ]
    return literal_table(
        panel.sparkSession,
        rows,
        "component int, feature string, loading double, variance_ratio double",
    )


def component_scores(panel: DataFrame) -> DataFrame:
    """Project each country-year onto the principal components from :func:`component_loadings`."""
    projected = with_pca_scores(panel, Scaling.fit(panel, COMPONENT_FEATURES))
    return projected.select("area", "year", "region", "pc1", "pc2")
