"""Estimate CO2 per capita from indicators alone, including for countries that report no food data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expm1, lit

from forkprint.analytics.countries import build_country_timelines
from forkprint.ml import datasets
from forkprint.ml.datasets import COUNTRY_PROTOCOL, PER_CAPITA_TASK
from forkprint.ml.encoding import Encoding
from forkprint.ml.forest import RandomForest
from forkprint.ml.interface import Model
from forkprint.ml.model_store import PER_CAPITA_MODEL, ModelStore
from forkprint.runtime import repartition_for_compute
from forkprint.warehouse.star import Star

_KEY = list(PER_CAPITA_TASK.key)


def estimate_per_capita(star: Star, model_store: ModelStore) -> DataFrame:
    """Return reported and predicted CO2 per capita for every country code and year with all the model's features.

    ``side`` is ``train`` or ``test`` for examples in the split by country, and ``new`` for all other rows.
    """
    examples_df = datasets.with_country_split(
        datasets.repartition_for_training(
            datasets.per_capita_examples(star), PER_CAPITA_TASK
        )
    )
    model = _load_or_fit_forest(
        datasets.split(examples_df, COUNTRY_PROTOCOL)[0], model_store
    )
    regions_df = star.countries.select("iso3", "region").distinct()
    features_df = repartition_for_compute(
        star.indicators.filter(col("population") > 0).join(regions_df, "iso3").dropna(),
        _KEY,
    )
    return (
        (
            model.predict(features_df)
            if model
            else features_df.withColumn("prediction", lit(None))
        )
        .join(
            build_country_timelines(star).select(*_KEY, "co2_per_capita"), _KEY, "left"
        )
        .join(examples_df.select(*_KEY, "country_side"), _KEY, "left")
        .select(
            *_KEY,
            "region",
            "co2_per_capita",
            coalesce("country_side", lit("new")).alias("side"),
            expm1("prediction").alias("predicted_co2_per_capita"),
        )
    )


def _load_or_fit_forest(train_df: DataFrame, model_store: ModelStore) -> Model | None:
    """Load the saved model. If it is missing, fit and save one first, or return None if ``train_df`` is empty."""
    if PER_CAPITA_MODEL not in model_store:
        encoding = Encoding.fit(train_df, PER_CAPITA_TASK)
        forest = RandomForest()
        if not encoding.scaling.n_rows:
            return None
        model_store.save(PER_CAPITA_MODEL, forest, forest.fit(train_df, encoding))
    return model_store.load(PER_CAPITA_MODEL)
