"""Distributions and rank correlations of the item-level footprints."""

from __future__ import annotations

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, percentile_approx

from forkprint.functions.numbers import decade
from forkprint.functions.probability import significance_stars
from forkprint.operators.quantiles import QUARTILES, describe
from forkprint.operators.reshape import unpivot_years
from forkprint.operators.small_results import literal_table
from forkprint.operators.statistics import histogram, spearman, with_significance
from forkprint.runtime import run_concurrently
from forkprint.vocabulary import INDICATORS
from forkprint.warehouse.facts import IMPACTS
from forkprint.warehouse.star import Star, is_valid_footprint

FOOTPRINT_BINS = 80
HISTORY_BINS = 50

# A rank error of 0.1% is invisible in a box plot.
_BOX_PLOT_ACCURACY = 1000


def _with_log_co2(footprints: DataFrame) -> DataFrame:
    return footprints.withColumn("log_co2", log1p("co2_total_kg"))


def describe_measures(star: Star) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for quantity, the three impacts and log CO2."""
    df = _with_log_co2(star.usable_columns("quantite_1000t", *IMPACTS))
    measures = literal_table(
        star.spark, [[name] for name in df.columns], "measure string"
    )
    return measures.join(describe(df, df.columns), "measure", "left").select(
        "measure",
        coalesce("n_values", lit(0)).alias("n_values"),
        "mean_value",
        col("sample_std").alias("std_value"),
        "min_value",
        *QUARTILES,
        "max_value",
    )


def histograms(star: Star, history: DataFrame | None = None) -> DataFrame:
    """Compute histograms of CO2, log CO2 and, if given, the values in the wide-format ``history`` table."""
    footprints = _with_log_co2(star.usable_columns("co2_total_kg"))
    series = {
        "co2": (footprints, "co2_total_kg", FOOTPRINT_BINS),
        "log_co2": (footprints, "log_co2", FOOTPRINT_BINS),
    }
    if history is not None:
        series["history_value"] = (unpivot_years(history, []), "value", HISTORY_BINS)
    bin_counts = run_concurrently(
        star.spark, *(partial(histogram, *args) for args in series.values())
    )
    labelled = (
        bins.select(lit(name).alias("series"), "*")
        for name, bins in zip(series, bin_counts)
    )
    return reduce(DataFrame.unionByName, labelled)


def box_plots(star: Star) -> DataFrame:
    """Compute the min, max and approximate quartiles of CO2 per category and decade in a single pass."""
    quartiles = percentile_approx(
        "co2_total_kg", list(QUARTILES.values()), _BOX_PLOT_ACCURACY
    )
    return (
        star.items()
        .filter(is_valid_footprint())
        .groupBy("category", decade("year").alias("decade"))
        .agg(
            count("*").alias("n_obs"),
            F.min("co2_total_kg").alias("min_co2"),
            F.max("co2_total_kg").alias("max_co2"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(
                    ("approx_q1", "approx_median", "approx_q3")
                )
            ),
        )
    )


def feature_correlations(star: Star) -> DataFrame:
    """Compute the Spearman correlation of each candidate model feature with CO2, and its significance."""
    features = ("quantite_1000t", *INDICATORS)
    df = star.usable().select("co2_total_kg", *features)
    return with_significance(
        spearman(df, [(feature, "co2_total_kg") for feature in features])
    ).select(
        col("column_a").alias("feature"),
        "n_rows",
        col("r").alias("rho"),
        "p_value",
        significance_stars(col("p_value")).alias("stars"),
    )


def correlation_matrix(star: Star) -> DataFrame:
    """Compute Spearman correlations among the footprint measures and indicators, one row per ordered pair."""
    df = star.usable().select(*IMPACTS, "quantite_1000t", *INDICATORS)
    return spearman(df, list(product(df.columns, repeat=2))).withColumnRenamed(
        "r", "rho"
    )
