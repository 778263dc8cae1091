"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from forkprint.runtime import materialize

MAX_TASK_EDGES = 1_000_000


def local_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component, for an in-memory graph with nodes ``0..n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[sources] != parent[targets]
        sources = parent[sources[unmerged]]
        targets = parent[targets[unmerged]]
    return parent


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its component ID. Isolated nodes keep their own ID."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_component")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_component", column))
        .select(*df.columns)
    )


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Map each ``node`` of the ``source``-``target`` edges to its ``component``, the minimum connected node ID.

    Applies randomized star contraction until the graph fits in one task: each node is randomly assigned
    heads or tails, and each tail merges into an adjacent head. Each iteration removes a constant fraction
    of the nodes, even on a long chain, and the edges of high-degree nodes are aggregated before the shuffle.
    """
    contractions = []
    while True:
        endpoints = (
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        edges = materialize(
            edges.filter(col("source") != col("target")).select(*endpoints).distinct()
        )
        if edges.count() <= max_task_edges:
            break
        contractions.append(materialize(_contract_edges(edges, toss=len(contractions))))
        edges = relabel(
            relabel(edges, "source", contractions[-1]), "target", contractions[-1]
        )

    components = materialize(
        edges.coalesce(1).mapInArrow(_label_components, "node bigint, component bigint")
    )
    if not contractions:
        return components
    for contraction in reversed(contractions):
        components = materialize(
            components.unionByName(relabel(contraction, "component", components))
        )
    members = materialize(
        components.union(components.select("component", "component")).distinct()
    )
    min_nodes = (
        members.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return materialize(relabel(members, "component", materialize(min_nodes)))


def _contract_edges(edges: DataFrame, toss: int) -> DataFrame:
    def is_head(node_col: str):
        return xxhash64(node_col, lit(toss)) >= 0

    return (
        edges.union(edges.select("target", "source"))
        .filter(~is_head("source") & is_head("target"))
        .groupBy(col("source").alias("node"))
        .agg(F.min("target").alias("component"))
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["source"], batch["target"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    local_connected_components(len(nodes), *endpoints.reshape(-1, 2).T)
                ],
            }
        )
