"""Query entry points that run the exploratory analysis on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkprint.runtime import materialize
from forkprint.sources.tables import Sources
from forkprint.study import footprints, hypotheses, panel
from forkprint.warehouse.store import open_star


def analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of country-years with complete indicators, used for correlations and statistical tests."""
    return panel.build_panel(open_star(spark, data_dir))


def _materialize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(analysis_panel(spark, data_dir))


def gdp_footprint_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between GDP per capita and food CO2 per capita."""
    return panel.gdp_correlation(_materialize_panel(spark, data_dir))


def region_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether food CO2 per capita differs between regions."""
    return panel.region_tests(_materialize_panel(spark, data_dir))


def regional_medians(
    spark: SparkSession, data_dir: str, since: int = panel.REGIONAL_SINCE
) -> DataFrame:
    """Rank regions by median food CO2 per capita."""
    return panel.regional_quartiles(analysis_panel(spark, data_dir), since)


def country_recent_means(
    spark: SparkSession, data_dir: str, since: int = panel.RECENT_SINCE
) -> DataFrame:
    """Compute each country's mean food CO2 per capita in recent years, for the world map."""
    return panel.recent_means(analysis_panel(spark, data_dir), since)


def principal_component_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of the panel's first two principal components."""
    return panel.component_loadings(_materialize_panel(spark, data_dir))


def principal_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each country-year onto the first two principal components, for a scatter plot by region."""
    return panel.component_scores(_materialize_panel(spark, data_dir))


def footprint_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the footprint measures."""
    return footprints.describe_measures(
        open_star(spark, data_dir, with_indicators=False)
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of footprints, log footprints and raw production values."""
    star = open_star(spark, data_dir, with_indicators=False)
    return footprints.histograms(star, Sources(spark, data_dir)["balance_history"])


def approx_footprint_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of item-level CO2 per category and decade."""
    return footprints.box_plots(open_star(spark, data_dir, with_indicators=False))


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of each candidate model feature with item-level CO2."""
    return footprints.feature_correlations(open_star(spark, data_dir))


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of the footprint measures and indicators."""
    return footprints.correlation_matrix(open_star(spark, data_dir))


def animal_share_by_gdp_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether animal products make up a larger share of food CO2 in richer countries."""
    return hypotheses.animal_share_by_wealth(open_star(spark, data_dir))


def meat_by_urban_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether more urbanised countries consume more meat per capita."""
    return hypotheses.meat_by_urbanisation(open_star(spark, data_dir))
