"""Entry points for the ML jobs, which run on a directory of source tables.

Models, metrics and the run log are stored under ``out_dir``. A scoring job loads its model from
there, and trains one first only if none has been saved.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from forkprint.analytics.countries import build_summary_for_year
from forkprint.ml import datasets
from forkprint.ml.datasets import FOOTPRINT_TASK
from forkprint.ml.encoding import Encoding
from forkprint.ml.interface import Learner
from forkprint.ml.learners import Boosting, MeanBaseline, Ridge
from forkprint.ml.model_store import ModelStore, runs_table
from forkprint.ml.per_capita import estimate_per_capita
from forkprint.operators.ordering import place
from forkprint.operators.small_results import literal_table
from forkprint.runtime import materialize, resolve_output_dir, run_concurrently
from forkprint.vocabulary import SEED
from forkprint.warehouse.store import open_star

_HOLD_OUT_COLUMNS = (
    "protocol",
    "model",
    "n_rows",
    "n_train",
    "n_test",
    "rmse",
    "mae",
    "r2",
)
_SCORE_COLUMNS = ("z_quantity", "z_gdp", "z_urban", "z_population", "z_farmland")


def _open_model_store(spark: SparkSession, out_dir: str | None) -> ModelStore:
    return ModelStore(spark, resolve_output_dir(spark, out_dir))


def _load_examples(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return materialize(
        datasets.build_footprint_examples(open_star(spark, data_dir), seed)
    )


def holdout_splits(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each footprint example's assignment in the random split and in the country holdout split."""
    examples_df = datasets.with_country_split(
        _load_examples(spark, data_dir, seed), seed
    )
    return examples_df.select(
        *FOOTPRINT_TASK.key, "iso3", "log_co2", "random_side", "country_side"
    )


def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the features of every footprint that has all indicators, fitting the encoding on complete rows."""
    task = FOOTPRINT_TASK
    footprints_df = datasets.build_footprint_rows(open_star(spark, data_dir)).dropna(
        subset=list(task.numeric)
    )
    footprints_df = materialize(footprints_df.select(*task.columns))
    encoding = Encoding.fit(footprints_df.dropna(), task)
    z_score_cols = [
        encoding.scaling.score(name).alias(alias)
        for name, alias in zip(task.numeric, _SCORE_COLUMNS)
    ]
    one_hot_cols = [
        array(*encoding.one_hot(name).values()).cast("array<int>").alias(f"{name}_hot")
        for name in task.categorical
    ]
    return footprints_df.select(*task.key, *z_score_cols, *one_hot_cols).filter(
        lit(encoding.scaling.n_rows > 0)
    )


def ridge_coefficients(
    spark: SparkSession, data_dir: str, alpha: float = 1.0
) -> DataFrame:
    """Return the intercept and coefficients of the ridge baseline for log CO2, fitted on all examples."""
    examples_df = _load_examples(spark, data_dir)
    encoding = Encoding.fit(examples_df, FOOTPRINT_TASK)
    model = Ridge(alpha).fit(examples_df, encoding)
    terms = (
        [("intercept", model.intercept), *model.coefficients.items()]
        if encoding.scaling.n_rows
        else []
    )
    return literal_table(spark, terms, "term string, coefficient double")


def boosted_model_residuals(
    spark: SparkSession, data_dir: str, n_rounds: int = Boosting.n_rounds
) -> DataFrame:
    """Fit gradient-boosted trees on the training split and return the prediction and residual for every example."""
    examples_df = _load_examples(spark, data_dir)
    train_df = datasets.split(examples_df)[0]
    encoding = Encoding.fit(train_df, FOOTPRINT_TASK)
    learner = Boosting(n_rounds) if encoding.scaling.n_rows else MeanBaseline()
    scored_df = (
        learner.fit(train_df, encoding)
        .predict(examples_df)
        .withColumnRenamed("prediction", "predicted")
    )
    residual = col("log_co2") - col("predicted")
    return scored_df.select(
        *FOOTPRINT_TASK.key,
        "log_co2",
        "random_side",
        "predicted",
        residual.alias("residual"),
    )


def score_per_capita_footprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the saved per-capita CO2 model to every country and year with indicators, with or without food data."""
    return estimate_per_capita(
        open_star(spark, data_dir), _open_model_store(spark, out_dir)
    )
