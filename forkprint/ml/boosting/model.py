"""Prediction and persistence for fitted gradient-boosted trees."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from forkprint.ml.binning import Binning, build_features_column
from forkprint.ml.boosting.sieve import Steps
from forkprint.ml.encoding import Encoding
from forkprint.ml.forest.nodes import STORED_NODE_DTYPE
from forkprint.runtime import broadcast_arrays
from forkprint.sources.json_files import read_json, write_json

_TREES_SCHEMA = "round bigint, nodes binary"


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble that adds a row's leaf values across ``trees`` to ``start`` and scales the sum by ``unit``."""

    encoding: Encoding
    binning: Binning
    trees: list[np.ndarray]
    start: float
    unit: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return df.withColumn("prediction", self.prediction(df.sparkSession))

    def prediction(self, spark: SparkSession) -> Column:
        """Build the prediction expression over the task's feature columns."""
        binning = self.binning
        broadcast_scorers = broadcast_arrays(
            spark, [Steps.of(tree, binning) for tree in self.trees]
        )

        def sum_leaf_values(features: pa.Array) -> pa.Array:
            columns = binning.bins(features).T.astype(np.intp, order="C")
            return pa.array(
                sum(
                    (scorer.taken(columns) for scorer in broadcast_scorers.value),
                    np.zeros(len(features)),
                )
            )

        return (
            arrow_udf(sum_leaf_values, "double")(build_features_column(self.encoding))
            + self.start
        ) * self.unit

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the trees as Parquet and the model metadata as JSON."""
        nodes = [
            tree[list(STORED_NODE_DTYPE.names)].astype(STORED_NODE_DTYPE).tobytes()
            for tree in self.trees
        ]
        trees = pa.table(
            {"round": np.arange(len(nodes)), "nodes": pa.array(nodes, pa.binary())}
        )
        spark.createDataFrame(trees, _TREES_SCHEMA).write.parquet(f"{model_dir}/trees")
        metadata = {
            "binning": asdict(self.binning),
            "start": self.start,
            "unit": self.unit,
        }
        write_json(spark, f"{model_dir}/boosting.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, encoding: Encoding
    ) -> "BoostedModel":
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, f"{model_dir}/boosting.json")
        table = (
            spark.read.schema(_TREES_SCHEMA)
            .parquet(f"{model_dir}/trees")
            .toArrow()
            .sort_by("round")
        )
        trees = [
            np.frombuffer(nodes, STORED_NODE_DTYPE)
            for nodes in table["nodes"].to_pylist()
        ]
        return cls(
            encoding,
            Binning(**metadata["binning"]),
            trees,
            metadata["start"],
            metadata["unit"],
        )
