"""Regression families other than the random forest: mean baseline, ridge and gradient boosting."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from forkprint.functions.numbers import sum_columns
from forkprint.ml.binning import DEFAULT_BINS
from forkprint.ml.boosting.model import BoostedModel
from forkprint.ml.boosting.rounds import boost
from forkprint.ml.encoding import Encoding
from forkprint.ml.interface import Learner, TrainingSet
from forkprint.ml.moments import compute_encoded_moments
from forkprint.sources.json_files import read_json, write_json
from forkprint.vocabulary import SEED

# Eigenvalues below this fraction of the largest are treated as rounding error.
_EIGENVALUE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per encoded feature."""

    encoding: Encoding
    intercept: float
    coefficients: dict[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        features = self.encoding.slots()
        terms = (
            features[name] * coefficient
            for name, coefficient in self.coefficients.items()
        )
        return df.withColumn("prediction", sum_columns(lit(self.intercept), *terms))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_json(
            spark,
            f"{model_dir}/linear.json",
            {"intercept": self.intercept, "coefficients": self.coefficients},
        )


class _LinearLearner(Learner):
    def load(
        self, spark: SparkSession, model_dir: str, encoding: Encoding
    ) -> LinearModel:
        return LinearModel(encoding, **read_json(spark, f"{model_dir}/linear.json"))


@dataclass(frozen=True)
class MeanBaseline(_LinearLearner):
    """Always predicts the training mean, as a baseline for the other models."""

    family: ClassVar[str] = "baseline_moyenne"

    def fit(self, train_df: DataFrame, encoding: Encoding) -> LinearModel:
        return LinearModel(encoding, encoding.scaling.means[encoding.task.target], {})


@dataclass(frozen=True)
class Ridge(_LinearLearner):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""

    family: ClassVar[str] = "ridge"
    alpha: float = 1.0

    def fit(self, train_df: DataFrame, encoding: Encoding) -> LinearModel:
        if not self.alpha >= 0:
            raise ValueError("alpha must not be negative.")
        scaling = encoding.scaling
        target = encoding.task.target
        feature_names = list(encoding.slots())
        zero_coefficients = dict.fromkeys(feature_names, 0.0)
        constant_features = encoding.constant_slots()
        nonconstant = [
            index
            for index, name in enumerate(feature_names)
            if name not in constant_features
        ]
        if not nonconstant or target in scaling.constant:
            return LinearModel(encoding, scaling.means[target], zero_coefficients)
        means, scatter = compute_encoded_moments(train_df, encoding)
        system = (
            scatter[np.ix_(nonconstant, nonconstant)]
            + self.alpha * np.eye(len(nonconstant)),
            scatter[nonconstant, -1],
        )
        # A feature's one-hot columns sum to 1, so the system is singular without regularisation.
        solution = (
            np.linalg.solve(*system)
            if self.alpha
            else np.linalg.lstsq(*system, _EIGENVALUE_TOLERANCE)[0]
        )
        coefficients = {
            feature_names[index]: value
            for index, value in zip(nonconstant, solution.tolist())
        }
        return LinearModel(
            encoding,
            float(means[-1] - means[nonconstant] @ solution),
            zero_coefficients | coefficients,
        )


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient boosting with squared loss; each round subsamples the rows and the features.

    Numeric features are discretised into ``n_bins`` the same way as for the forest, so the two are comparable.
    """

    family: ClassVar[str] = "boosting"
    n_rounds: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED
    n_bins: int = DEFAULT_BINS

    def fit(self, train_df: DataFrame, encoding: Encoding) -> BoostedModel:
        return boost([TrainingSet(train_df, encoding)], self.n_bins, [self])[0]

    def fit_each(
        self, training_sets: Sequence[TrainingSet]
    ) -> list[Callable[[], BoostedModel]]:
        """Fit all training sets together, in the same number of passes as a single set."""
        return [
            lambda model=model: model
            for model in boost(training_sets, self.n_bins, [self])
        ]

    def load(
        self, spark: SparkSession, model_dir: str, encoding: Encoding
    ) -> BoostedModel:
        return BoostedModel.load(spark, model_dir, encoding)

    def kinship(self) -> Hashable:
        """Group by bin count, since boosters with the same bins can share training passes."""
        return self.family, self.n_bins

    @classmethod
    def predict_for_kin(
        cls,
        learners: Sequence[Boosting],
        train_df: DataFrame,
        test_df: DataFrame,
        encoding: Encoding,
    ) -> DataFrame:
        models = boost([TrainingSet(train_df, encoding)], learners[0].n_bins, learners)
        return test_df.withColumn(
            "predictions",
            array(*(model.prediction(test_df.sparkSession) for model in models)),
        )
