"""Persist models, their metrics and the evaluation run log under one directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from forkprint import filesystem
from forkprint.ml.encoding import Encoding
from forkprint.ml.evaluation import EvaluationRun
from forkprint.ml.forest import RandomForest
from forkprint.ml.interface import Learner, Model
from forkprint.ml.learners import Boosting, MeanBaseline, Ridge
from forkprint.operators.small_results import literal_table
from forkprint.sources.csv_files import write_csv
from forkprint.sources.json_files import read_json, write_json

FOOTPRINT_MODEL = "footprint"
PER_CAPITA_MODEL = "per_capita"
CLUSTER_MODEL = "clusters"
BEST_MODEL = "best_family"

_FAMILIES = {
    learner.family: learner for learner in (MeanBaseline, Ridge, RandomForest, Boosting)
}
_RUN_SCHEMA = (
    "task string, run_name string, protocol string, model string, settings string, n_rows bigint, n_train bigint, "
    "n_test bigint, rmse double, mae double, r2 double, cv_r2_mean double, cv_r2_std double"
)


def runs_table(spark: SparkSession, runs: Sequence[EvaluationRun]) -> DataFrame:
    """Return one row per run, with its hyperparameters and metrics."""
    rows = [
        (
            run.task.name,
            run.run_name,
            run.protocol,
            run.name,
            json.dumps(asdict(run.learner)),
            *run.figures().values(),
        )
        for run in runs
    ]
    return literal_table(spark, rows, _RUN_SCHEMA)


@dataclass(frozen=True)
class ModelStore:
    """Model storage under ``root``. Each model has a ``model.json`` with the metadata of its current version."""

    spark: SparkSession
    root: str

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._description_path(name))

    def description(self, name: str) -> dict[str, Any]:
        """Read the metadata of the model ``name``."""
        return read_json(self.spark, self._description_path(name))

    def describe(self, name: str, metadata: dict[str, Any]) -> None:
        """Write ``metadata`` as the current version of the model ``name``."""
        write_json(self.spark, self._description_path(name), metadata)

    def save(
        self, name: str, learner: Learner, model: Model, **extra_metadata: Any
    ) -> None:
        """Save a regression model with its hyperparameters, encoding and ``extra_metadata``.

        The model is written to a new directory and the metadata is updated last, so a scoring job that
        runs concurrently, or after a failed save, still finds the previous version intact.
        """
        version = uuid.uuid4().hex
        model.save(self.spark, f"{self.root}/{name}/{version}")
        metadata = {
            "version": version,
            "family": learner.family,
            "settings": asdict(learner),
        }
        self.describe(
            name,
            {**metadata, "encoding": model.encoding.to_document(), **extra_metadata},
        )

    def load(self, name: str) -> Model:
        """Load the current version of the regression model ``name``."""
        metadata = self.description(name)
        learner = _FAMILIES[metadata["family"]](**metadata["settings"])
        model_dir = f"{self.root}/{name}/{metadata['version']}"
        return learner.load(
            self.spark, model_dir, Encoding.from_document(metadata["encoding"])
        )

    def write_metrics(self, metrics: dict[str, Any], name: str | None = None) -> None:
        """Write the metrics of the model ``name``, or of the whole training run if no name is given."""
        write_json(
            self.spark,
            f"{self.root}/{name}/metrics.json" if name else f"{self.root}/metrics.json",
            metrics,
        )

    def log_runs(self, runs: Sequence[EvaluationRun]) -> None:
        """Add the runs to the append-only log and refresh its CSV export."""
        runs_df = runs_table(self.spark, runs).withColumn(
            "logged_at", current_timestamp()
        )
        runs_df.write.mode("append").parquet(f"{self.root}/runs")
        write_csv(
            self.run_log().orderBy("logged_at", "task", "run_name"),
            f"{self.root}/runs.csv",
        )

    def run_log(self) -> DataFrame:
        """Read all logged runs."""
        return self.spark.read.schema(f"{_RUN_SCHEMA}, logged_at timestamp").parquet(
            f"{self.root}/runs"
        )

    def _description_path(self, name: str) -> str:
        return f"{self.root}/{name}/model.json"
