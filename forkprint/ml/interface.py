"""Interfaces shared by all regression model families."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from functools import partial
from typing import ClassVar, NamedTuple, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat

from forkprint.ml.encoding import Encoding


class Model(Protocol):
    """A fitted regression model and its feature encoding."""

    encoding: Encoding

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``df``, which must contain the task's features."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the fitted parameters, excluding the encoding, under ``model_dir``."""


class TrainingSet(NamedTuple):
    """Training rows and the encoding fitted on them."""

    rows: DataFrame
    encoding: Encoding


class Learner(ABC):
    """A model family with its hyperparameters, which are the fields of a frozen dataclass."""

    family: ClassVar[str]

    @abstractmethod
    def fit(self, train_df: DataFrame, encoding: Encoding) -> Model:
        """Fit a model on ``train_df``, using an ``encoding`` fitted on the same data."""

    @abstractmethod
    def load(self, spark: SparkSession, model_dir: str, encoding: Encoding) -> Model:
        """Load a model of this family from ``model_dir``."""

    def fit_each(
        self, training_sets: Sequence[TrainingSet]
    ) -> list[Callable[[], Model]]:
        """Return one callable per training set that produces its model. Any shared work is done up front."""
        return [partial(self.fit, *training_set) for training_set in training_sets]

    def kinship(self) -> Hashable:
        """Return a grouping key that is equal for learners whose predictions can come from a single fit."""
        return self

    @classmethod
    def predict_for_kin(
        cls,
        learners: Sequence[Self],
        train_df: DataFrame,
        test_df: DataFrame,
        encoding: Encoding,
    ) -> DataFrame:
        """Add a ``predictions`` array to ``test_df``, one per learner. All must share a :meth:`kinship` key."""
        scored_df = learners[0].fit(train_df, encoding).predict(test_df)
        return scored_df.withColumn(
            "predictions", array_repeat("prediction", len(learners))
        )
