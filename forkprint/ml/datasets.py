"""Datasets for the two regression tasks, with random and country-grouped train/test splits."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, when

from forkprint.analytics.countries import build_country_timelines
from forkprint.operators.ordering import row_numbers
from forkprint.operators.sampling import lot
from forkprint.runtime import materialize, repartition_for_compute
from forkprint.vocabulary import INDICATORS, SEED
from forkprint.warehouse.star import Star

TEST_FRACTION = Fraction(1, 5)

# A random split overestimates performance because a country's consecutive years are near duplicates.
# Holding out entire countries measures how well a model generalizes to unseen ones.
RANDOM_PROTOCOL = "aleatoire"
COUNTRY_PROTOCOL = "groupe_pays"
SPLIT_COLUMNS = {RANDOM_PROTOCOL: "random_side", COUNTRY_PROTOCOL: "country_side"}


@dataclass(frozen=True)
class Task:
    """A task that predicts ``target`` from ``numeric`` and ``categorical`` features of rows identified by ``key``."""

    name: str
    key: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    target: str

    @property
    def columns(self) -> list[str]:
        """The key, country code, feature and target columns, without duplicates."""
        return list(
            dict.fromkeys(
                (*self.key, "iso3", *self.numeric, *self.categorical, self.target)
            )
        )


# The item footprint is quantity times emission factor, so this model mostly relearns that product and serves
# as a scenario calculator. The per-capita task has no quantity feature and is a true prediction problem.
FOOTPRINT_TASK = Task(
    "A_calculateur",
    ("area", "year", "item"),
    ("quantite_1000t", *INDICATORS),
    ("category", "region"),
    "log_co2",
)
PER_CAPITA_TASK = Task(
    "B_predictif", ("iso3", "year"), INDICATORS, ("region",), "log_co2_per_capita"
)


def build_footprint_rows(star: Star) -> DataFrame:
    """Return the usable footprints with the item-level target column, including rows with missing values."""
    return star.usable().withColumn(FOOTPRINT_TASK.target, log1p("co2_total_kg"))


def build_footprint_examples(star: Star, seed: int = SEED) -> DataFrame:
    """Build the examples for the item-level task, with the ``random_side`` split column."""
    return _build_examples(build_footprint_rows(star), FOOTPRINT_TASK, seed)


def per_capita_examples(star: Star, seed: int = SEED) -> DataFrame:
    """Build the examples for the per-capita task, with the ``random_side`` split column."""
    populated_df = build_country_timelines(star).filter(col("population") > 0)
    return _build_examples(
        populated_df.withColumn(PER_CAPITA_TASK.target, log1p("co2_per_capita")),
        PER_CAPITA_TASK,
        seed,
    )


def _build_examples(df: DataFrame, task: Task, seed: int) -> DataFrame:
    is_test = lot(task.key, seed, "holdout") < float(TEST_FRACTION)
    return (
        df.select(*task.columns)
        .dropna()
        .withColumn("random_side", _split_label(is_test))
    )


def repartition_for_training(
    examples: DataFrame, task: Task = FOOTPRINT_TASK
) -> DataFrame:
    """Repartition the examples evenly across all cores and materialize them, as tree training is compute-bound.

    Rows with the same location and year (the first two key columns) share most features, so they are colocated to
    improve compression.
    """
    return materialize(repartition_for_compute(examples, task.key[:2]))


def with_country_split(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``country_side`` to materialized examples, holding out all rows for a fifth of the countries, rounded up."""
    random_order = [lot(["iso3"], seed, "country"), "iso3"]
    countries = materialize(
        row_numbers(examples.select("iso3").distinct(), random_order, "draw")
    )
    is_test = col("draw") <= math.ceil(countries.count() * TEST_FRACTION)
    return examples.join(
        countries.select("iso3", _split_label(is_test).alias("country_side")),
        "iso3",
        "left",
    )


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def split(
    examples: DataFrame, protocol: str = RANDOM_PROTOCOL
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets for ``protocol``."""
    split_col = col(SPLIT_COLUMNS[protocol])
    return examples.filter(split_col == "train"), examples.filter(split_col == "test")
