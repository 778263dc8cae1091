"""Feature encoding, fitted on training data only and stored with the model."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit

from forkprint.ml.datasets import Task
from forkprint.operators.scaling import Scaling
from forkprint.operators.small_results import collect_if_small
from forkprint.runtime import run_concurrently

MAX_ONE_HOT_SLOTS = 4096


@dataclass(frozen=True)
class Encoding:
    """Standardizes numeric features and one-hot encodes categorical features.

    The scaling also covers the target, because some learners need its mean and standard deviation.
    """

    task: Task
    scaling: Scaling
    vocabularies: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, task: Task) -> Encoding:
        """Compute means, standard deviations and vocabularies from ``df``."""
        categories_df = (
            df.unpivot([], list(task.categorical), "feature", "value")
            .dropna()
            .distinct()
        )
        scaling, categories = run_concurrently(
            df.sparkSession,
            lambda: Scaling.fit(df, (*task.numeric, task.target)),
            lambda: collect_if_small(categories_df, MAX_ONE_HOT_SLOTS),
        )
        if categories is None:
            raise ValueError(
                f"{task.categorical} have over {MAX_ONE_HOT_SLOTS} values: too many to one-hot encode."
            )
        vocabularies = {
            name: sorted(row.value for row in categories if row.feature == name)
            for name in task.categorical
        }
        return cls(task, scaling, vocabularies)

    def code(self, name: str) -> Column:
        """Return the 1-based vocabulary index for feature ``name``, or 0 for a null or unseen value."""
        vocabulary = lit(self.vocabularies[name]).cast("array<string>")
        return coalesce(array_position(vocabulary, col(name)), lit(0))

    def one_hot(self, name: str) -> dict[str, Column]:
        """Return the one-hot columns of feature ``name``, keyed by slot name. Null or unseen values are all zeros."""
        return {
            f"{name}={value}": col(name).eqNullSafe(value).cast("int")
            for value in self.vocabularies[name]
        }

    def slots(self) -> dict[str, Column]:
        """Return all encoded features by name: numeric features first, then one-hot slots such as ``region=Asia``."""
        slots = {name: self.scaling.score(name) for name in self.task.numeric}
        for name in self.task.categorical:
            slots |= self.one_hot(name)
        return slots

    def constant_slots(self) -> set[str]:
        """Return the names of the slots that are constant in the training data."""
        constant_one_hot = (
            f"{name}={values[0]}"
            for name, values in self.vocabularies.items()
            if len(values) == 1
        )
        return {*self.scaling.constant, *constant_one_hot}

    def to_document(self) -> dict:
        """Convert the encoding to a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict) -> Encoding:
        """Restore an encoding from the output of :meth:`to_document`."""
        task = {
            field: tuple(value) if isinstance(value, list) else value
            for field, value in document["task"].items()
        }
        return cls(
            Task(**task), Scaling(**document["scaling"]), document["vocabularies"]
        )
