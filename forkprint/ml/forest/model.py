"""Prediction and persistence for a fitted random forest, stored as a table of parts."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from forkprint.ml.binning import Binning, build_features_column
from forkprint.ml.encoding import Encoding
from forkprint.ml.forest.nodes import (
    PACKED_RECORDS_SCHEMA,
    STORED_NODE_DTYPE,
    chunks,
    unpack_records,
    pack_records,
    decode_records,
)
from forkprint.ml.forest.routes import Routes, distinct_rows
from forkprint.operators.arrays import as_lists
from forkprint.runtime import materialize, broadcast_arrays, repartition_for_compute
from forkprint.sources.json_files import read_json, write_json

MAX_BROADCAST_NODES = 4_000_000

TOP_TREE_PART_ID = -1
PARTS_SCHEMA = "grove bigint, part bigint, n_nodes bigint, stubs array<bigint>, nodes binary, gains array<double>"

_SHIFT_BYTES = 4 << 20
# Number of batches scored against one tree before moving to the next, while its nodes are in the CPU cache.
_BATCHES_PER_BLOCK = 32


class Pruning(NamedTuple):
    """Limits a forest to its first ``n_trees`` trees, to ``max_depth``, and to splits of at least ``min_split`` rows."""

    n_trees: int
    max_depth: int | None = None
    min_split: int = 0

    def values(
        self, nodes: np.ndarray, path: list[np.ndarray], tree_ids: int | np.ndarray
    ) -> np.ndarray:
        """Return the value of the deepest unpruned node on each row's decision path, or 0 if there is none."""
        values = np.zeros(len(path[0]))
        unresolved = np.flatnonzero(
            np.broadcast_to(tree_ids, len(path[0])) < self.n_trees
        )
        for level in reversed(path):
            node = nodes[level[unresolved]]
            is_retained = node["parent_weight"] >= self.min_split
            if self.max_depth is not None:
                is_retained &= node["depth"] <= self.max_depth
            values[unresolved[is_retained]] = node["value"][is_retained]
            if not len(unresolved := unresolved[~is_retained]):
                break
        return values

    def cut_back(self, nodes: np.ndarray, n_subtrees: int | None = None) -> np.ndarray:
        """Return the value of the deepest unpruned node on the path to each node, or 0 if there is none.

        ``nodes`` holds either complete trees or ``n_subtrees`` subtrees whose roots come first.
        """
        is_retained = nodes["parent_weight"] >= self.min_split
        if self.max_depth is not None:
            is_retained &= nodes["depth"] <= self.max_depth
        values = np.where(is_retained, nodes["value"], 0)
        level = (
            np.flatnonzero(nodes["depth"] == 0)
            if n_subtrees is None
            else np.arange(n_subtrees)
        )
        while len(parents := level[nodes["low"][level] <= nodes["high"][level]]):
            level = (nodes["outside"][parents, None] + np.arange(2)).ravel()
            values[level] = np.where(
                is_retained[level], values[level], values[parents].repeat(2)
            )
        return values


def build_part_row(
    grove: int, part_id: int, stubs: np.ndarray, nodes: np.ndarray
) -> pa.Table:
    """Build one row of the parts table: a tree group's top trees, or subtrees whose roots replace the top-tree ``stubs``."""
    return pa.table(
        {
            "grove": [grove],
            "part": [part_id],
            "n_nodes": [len(nodes)],
            "stubs": [stubs.astype("i8")],
            "nodes": [
                nodes[list(STORED_NODE_DTYPE.names)].astype(STORED_NODE_DTYPE).tobytes()
            ],
            "gains": [np.bincount(nodes["slot"], nodes["gain"])],
        }
    )


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest. Nodes are stored in the ``parts`` table, with values in multiples of ``unit``."""

    encoding: Encoding
    parts: DataFrame
    binning: Binning
    n_trees: int
    unit: float

    def predict(
        self, rows: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
    ) -> DataFrame:
        """Add a ``prediction`` column with the mean prediction of all trees."""
        predictions_df = self.predict_pruned(
            rows, [Pruning(self.n_trees)], max_broadcast_nodes
        )
        return predictions_df.select(
            *rows.columns, col("predictions")[0].alias("prediction")
        )

    def predict_pruned(
        self,
        rows: DataFrame,
        prunings: Sequence[Pruning],
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    ) -> DataFrame:
        """Add a ``predictions`` array column with one prediction per pruning configuration.

        A forest of up to ``max_broadcast_nodes`` nodes is broadcast to avoid a shuffle. For larger forests, only
        the top trees are broadcast: they route each row to its subtrees, which stay on the executors.
        """
        node_counts = dict(self.parts.groupBy("grove").sum("n_nodes").collect())
        if len(node_counts) == 1 and node_counts[0] <= max_broadcast_nodes:
            sums_df = rows.withColumn(
                "sums",
                self._sums(_attach_subtrees(self.parts), range(self.n_trees), prunings),
            )
        else:
            indexed_df = materialize(
                rows.withColumn("_row", monotonically_increasing_id())
            )
            partial_sums_df = reduce(
                DataFrame.union,
                (
                    self._sums_by_join(indexed_df, group_id, prunings)
                    for group_id in node_counts
                ),
            )
            totals = array(
                *(F.sum(col("sums")[index]) for index in range(len(prunings)))
            )
            sums_df = indexed_df.join(
                partial_sums_df.groupBy("_row").agg(totals.alias("sums")), "_row"
            )
        means = (
            col("sums")[index] * self.unit / pruning.n_trees
            for index, pruning in enumerate(prunings)
        )
        return sums_df.select(*rows.columns, array(*means).alias("predictions"))

    def _sums(
        self, nodes: np.ndarray, tree_ids: range, prunings: Sequence[Pruning]
    ) -> Column:
        """Build a column that sums the trees' predictions for each pruning. Their roots must come first in ``nodes``."""
        binning = self.binning
        lookups = Routes.of(nodes, binning.dtype), [
            pruning.cut_back(nodes) for pruning in prunings
        ]
        lookups_bc = broadcast_arrays(self.parts.sparkSession, lookups)

        def sum_predictions(features: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                as_lists,
                _sum_leaf_values(
                    map(binning.bins, features), *lookups_bc.value, tree_ids, prunings
                ),
            )

        return arrow_udf(sum_predictions, "array<double>")(
            build_features_column(self.encoding)
        )

    def _sums_by_join(
        self, rows: DataFrame, grove: int, prunings: Sequence[Pruning]
    ) -> DataFrame:
        """Compute the partial ``sums`` that each part of a tree group contributes to each ``_row``."""
        parts_df = self.parts.filter(col("grove") == grove)
        binning = self.binning
        subtrees_df = parts_df.filter(col("part") != TOP_TREE_PART_ID)
        top_part = parts_df.filter(col("part") == TOP_TREE_PART_ID).first()
        top_nodes = np.frombuffer(top_part.nodes, STORED_NODE_DTYPE)
        tree_ids = range(grove, grove + len(top_part.stubs))
        stub_parts = subtrees_df.select(
            "part", explode("stubs").alias("stub")
        ).toArrow()
        part_by_node = np.full(len(top_nodes), TOP_TREE_PART_ID)
        part_by_node[stub_parts["stub"].to_numpy()] = stub_parts["part"].to_numpy()
        routing_bc = broadcast_arrays(
            rows.sparkSession, (Routes.of(top_nodes, binning.dtype), part_by_node)
        )
        record_dtype = np.dtype(
            [
                ("row", "i8"),
                ("tree", "i4"),
                ("at", "i4"),
                ("bins", binning.dtype, (len(binning.widths),)),
            ]
        )

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            routes, part_ids = routing_bc.value
            for batch in batches:
                row_ids = batch["_row"].to_numpy()
                bins = binning.bins(batch["features"])
                for root, tree_id in enumerate(tree_ids):
                    leaf_ids = routes.leaves(bins, root)
                    records = np.rec.fromarrays(
                        [row_ids, np.full(len(leaf_ids), tree_id), leaf_ids, bins],
                        record_dtype,
                    )
                    yield pack_records(part_ids[leaf_ids], records)

        def predict_subtrees(packed_records: pa.Table, part: pa.Table) -> pa.Table:
            records = unpack_records(packed_records, record_dtype)
            nodes = decode_records(part["nodes"], STORED_NODE_DTYPE)
            stubs = part["stubs"][0].as_py()
            routes = Routes.of(nodes, binning.dtype)
            leaf_ids = routes.leaves(
                records["bins"].copy(), np.searchsorted(stubs, records["at"])
            )
            row_ids, inverse = np.unique(records["row"], return_inverse=True)
            sums = [
                np.bincount(
                    inverse,
                    pruning.cut_back(nodes, len(stubs))[leaf_ids]
                    * (records["tree"] < pruning.n_trees),
                )
                for pruning in prunings
            ]
            return pa.table({"_row": row_ids, "sums": as_lists(np.array(sums, "f8").T)})

        routed_df = rows.select(
            "_row", build_features_column(self.encoding)
        ).mapInArrow(route_rows, PACKED_RECORDS_SCHEMA)
        grouped_rows, grouped_subtrees = _group_by_salted_part(
            materialize(routed_df.filter(col("part") != TOP_TREE_PART_ID)), subtrees_df
        )
        subtree_sums_df = grouped_rows.cogroup(grouped_subtrees).applyInArrow(
            predict_subtrees, "_row bigint, sums array<double>"
        )
        return subtree_sums_df.union(
            rows.select("_row", self._sums(top_nodes, tree_ids, prunings).alias("sums"))
        )

    def importances(self) -> dict[str, float]:
        """Return each encoded feature's share of the forest's total reduction in squared error."""
        gains = dict(
            self.parts.select(posexplode("gains")).groupBy("pos").sum("col").collect()
        )
        total = sum(gains.values()) or 1.0
        return {
            name: gains.get(index, 0.0) / total
            for index, name in enumerate(self.encoding.slots())
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the parts table as Parquet and the model metadata as JSON."""
        self.parts.write.parquet(f"{folder}/parts")
        metadata = {
            "binning": asdict(self.binning),
            "n_trees": self.n_trees,
            "unit": self.unit,
        }
        write_json(spark, f"{folder}/forest.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, encoding: Encoding
    ) -> "ForestModel":
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, f"{folder}/forest.json")
        parts_df = spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")
        return cls(
            encoding,
            parts_df,
            Binning(**metadata["binning"]),
            metadata["n_trees"],
            metadata["unit"],
        )


def _sum_leaf_values(
    batches: Iterator[np.ndarray],
    routes: Routes,
    values: list[np.ndarray],
    tree_ids: range,
    prunings: Sequence[Pruning],
) -> Iterator[np.ndarray]:
    """For each block of binned rows, yield the leaf ``values`` summed across trees, per row and pruning."""
    for block in batched(batches, _BATCHES_PER_BLOCK):
        bins, inverse = distinct_rows(np.concatenate(block))
        sums = np.zeros((len(prunings), len(bins)))
        for root, tree_id in enumerate(tree_ids):
            for bins_chunk, sums_chunk in zip(chunks(bins), chunks(sums.T)):
                leaf_ids = routes.leaves(bins_chunk, root)
                for total, pruning, node_values in zip(sums_chunk.T, prunings, values):
                    if tree_id < pruning.n_trees:
                        total += node_values.take(leaf_ids)
        yield sums.T[inverse]


def _group_by_salted_part(
    routed_df: DataFrame, subtrees_df: DataFrame
) -> list[GroupedData]:
    """Group both inputs by part and salt (``shift``). To mitigate skew, parts with many rows are replicated across salts."""
    n_salts = ceil(F.sum(length("content")) / _SHIFT_BYTES).alias("n_shifts")
    salt_counts_df = materialize(routed_df.groupBy("part").agg(n_salts))
    row_salt = pmod(xxhash64("content"), "n_shifts")
    all_salts = explode(sequence(lit(0), col("n_shifts") - 1))
    salted_dfs = (
        df.join(salt_counts_df, "part").withColumn("shift", salt)
        for df, salt in ((routed_df, row_salt), (subtrees_df, all_salts))
    )
    return [
        repartition_for_compute(df.drop("n_shifts"), ["part", "shift"]).groupBy(
            "part", "shift"
        )
        for df in salted_dfs
    ]


def _attach_subtrees(parts_df: DataFrame) -> np.ndarray:
    """Collect one tree group's parts into a single node array, replacing each top-tree stub with its subtree."""
    table = parts_df.toArrow().sort_by("part")
    nodes = decode_records(table["nodes"], STORED_NODE_DTYPE).copy()
    ends = table["n_nodes"].to_numpy().cumsum()
    for start, end, stubs in zip(ends, ends[1:], table["stubs"].to_pylist()[1:]):
        nodes["outside"][start:end] += start
        nodes[stubs] = nodes[start : start + len(stubs)]
    return nodes
