"""Distributed forest training: one Spark pass per top-tree level, then one shuffle for all subtrees."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, floor, inline

from forkprint.ml.binning import Binning
from forkprint.ml.forest.crates import LeafBatch, Plan, pack_sampled_rows
from forkprint.ml.forest.model import (
    TOP_TREE_PART_ID,
    MAX_BROADCAST_NODES,
    PARTS_SCHEMA,
    build_part_row,
)
from forkprint.ml.forest.nodes import (
    SPLIT_DTYPE,
    Splitter,
    apply_splits,
    chunks,
    update_histogram,
    split_rows,
    sum_by_key,
    bootstrap_counts,
    decode_records,
)
from forkprint.runtime import materialize, scratch_scope, broadcast_arrays

_BATCHES_PER_BLOCK = 64
_PARENTS_PER_REDUCER = 8
# Conservative estimate of the nodes added to a top tree for every task_rows rows.
_CROWN_NODES_PER_TASK = 16
_SAMPLED_ROWS_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "crate": pa.int64(),
        "twins": pa.list_(pa.int64()),
        "content": pa.binary(),
    }
)
_HISTOGRAM_COLUMNS = ["key", "weight", "total"]


def max_trees_per_group(n_rows: int, max_depth: int, task_rows: int) -> int:
    """Estimate how many trees can be trained together while their top trees stay small enough to broadcast."""
    nodes_per_tree = min(
        2 ** min(max_depth + 1, 62), _CROWN_NODES_PER_TASK * (n_rows // task_rows + 1)
    )
    return max(1, MAX_BROADCAST_NODES // nodes_per_tree)


def grow_trees(
    examples: DataFrame,
    binning: Binning,
    splitter: Splitter,
    roots: np.ndarray,
    grove: int,
    task_rows: int,
) -> DataFrame:
    """Grow trees from ``roots`` on examples from :func:`in_blocks` and return their parts.

    ``grove`` identifies the tree group by the index of its first tree. Nodes with more than ``task_rows`` sampled rows
    belong to the top trees.
    """
    top_nodes = roots.copy()
    top_nodes["outside"] -= grove
    top_nodes = _grow_top_trees(examples, binning, splitter, top_nodes, task_rows)
    is_small = splitter.may_split(top_nodes) & (top_nodes["weight"] <= task_rows)
    subtrees_df = _grow_subtrees(
        examples, binning, splitter, top_nodes, is_small, grove, task_rows
    )
    # Store the small leaves as zero-valued stubs, since their subtrees hold the values.
    stubbed_nodes = top_nodes.copy()
    stubbed_nodes["value"][is_small] = 0
    return subtrees_df.union(
        examples.sparkSession.createDataFrame(
            build_part_row(
                grove, TOP_TREE_PART_ID, np.arange(len(roots)), stubbed_nodes
            )
        )
    )


@contextmanager
def in_blocks(examples: DataFrame, binning: Binning) -> Iterator[DataFrame]:
    """Cache examples (``features``, ``target`` and the row hash ``lot``) as binned blocks so they are encoded only once.

    Each block is sorted by bin values and stored in columnar order, which compresses well.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = (
            (
                binning.bins(batch["features"]),
                np.array(batch["target"]),
                np.array(batch["lot"]),
            )
            for batch in batches
        )
        for block in batched(binned, _BATCHES_PER_BLOCK):
            bins, targets, row_hashes = (
                np.concatenate(arrays) for arrays in zip(*block)
            )
            order = np.lexsort(bins.T)
            fields = [
                [values.take(order, axis=0).T.tobytes()]
                for values in (bins, targets, row_hashes)
            ]
            yield pa.record_batch(fields, ["bins", "targets", "lots"])

    blocks_df = examples.mapInArrow(
        pack_blocks, "bins binary, targets binary, lots binary"
    ).persist()
    try:
        yield blocks_df
    finally:
        blocks_df.unpersist()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], binning: Binning
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bins, targets and row hashes of each cached block."""
    for batch in batches:
        for bins, targets, row_hashes in zip(*batch.columns):
            columns = np.frombuffer(bins.as_py(), binning.dtype).reshape(
                len(binning.widths), -1
            )
            yield columns.T.copy(), np.frombuffer(targets.as_py(), "f8"), np.frombuffer(
                row_hashes.as_py(), "u8"
            )


def _route_to_leaves(
    crown: np.ndarray, is_selected: np.ndarray, bins: np.ndarray
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield row indices and a ``{leaf: tree seed}`` mapping of the selected leaves that receive exactly those rows.

    Branches without a selected leaf are skipped, and trees share a traversal as long as their splits match.
    """
    columns = np.ascontiguousarray(bins.T)
    first_child = crown["outside"]
    conditions = crown[["column", "low", "high"]]
    leads_to_selected = is_selected.copy()
    for depth in reversed(range(crown["depth"].max())):
        parents = np.flatnonzero(
            (crown["depth"] == depth) & (crown["low"] <= crown["high"])
        )
        leads_to_selected[parents] = (
            leads_to_selected[first_child[parents]]
            | leads_to_selected[first_child[parents] + 1]
        )
    roots = np.flatnonzero(leads_to_selected & (crown["depth"] == 0))
    pending = [(np.arange(len(bins)), dict(zip(roots.tolist(), crown["lot"][roots])))]
    while pending:
        rows, tree_seeds = pending.pop()
        if reached := {
            node: seed for node, seed in tree_seeds.items() if is_selected[node]
        }:
            yield rows, reached
        seeds_by_condition = defaultdict(dict)
        for node in sorted(tree_seeds.keys() - reached.keys()):
            seeds_by_condition[conditions[node].item()][int(first_child[node])] = (
                tree_seeds[node]
            )
        for (column, low, high), first_child_seeds in seeds_by_condition.items():
            for side, child_rows in enumerate(
                split_rows(rows, columns[column], low, high)
            ):
                children = {
                    first + side: seed
                    for first, seed in first_child_seeds.items()
                    if leads_to_selected[first + side]
                }
                if children and len(child_rows):
                    pending.append((child_rows, children))


class _Level(NamedTuple):
    """One top-tree level: the ``large`` leaves to split and the ``counted`` leaves whose histograms are built from rows.

    The heavier sibling's histogram is derived by histogram subtraction: the parent's minus the lighter sibling's.
    ``heir`` maps both of those nodes to the heavier sibling. A root is its own ``parent``.
    """

    crown: np.ndarray
    large: np.ndarray
    counted: np.ndarray
    heir: np.ndarray
    parent: np.ndarray

    @classmethod
    def of(cls, crown: np.ndarray, is_large: np.ndarray) -> "_Level":
        internal_nodes = np.flatnonzero(crown["low"] <= crown["high"])
        first_child = crown["outside"][internal_nodes]
        is_second_heavier = (
            crown["weight"][first_child + 1] > crown["weight"][first_child]
        )
        node_triples = np.stack(
            [
                internal_nodes,
                first_child + is_second_heavier,
                first_child + ~is_second_heavier,
            ]
        )
        internal_nodes, heavier, lighter = node_triples[:, is_large[node_triples[1]]]
        needs_scan = is_large.copy()
        derived_node = np.full(len(crown), -1)
        parent = np.arange(len(crown))
        needs_scan[heavier], needs_scan[lighter] = False, True
        derived_node[internal_nodes], derived_node[lighter], parent[lighter] = (
            heavier,
            heavier,
            internal_nodes,
        )
        return cls(crown, is_large, needs_scan, derived_node, parent)

    def histograms(
        self, keys: np.ndarray, weights: np.ndarray, totals: np.ndarray, n_cells: int
    ) -> list[np.ndarray]:
        """Compute the large leaves' non-empty histogram cells from those of the counted leaves and their parents."""
        node, cell = np.divmod(keys, n_cells)
        is_large = self.large[node]
        is_operand = self.heir[node] >= 0
        signs = np.where(self.counted[node], -1, 1)
        subtraction_terms = (
            self.heir[node] * n_cells + cell,
            weights * signs,
            totals * signs,
        )
        cells = [
            np.append(direct[is_large], terms[is_operand])
            for direct, terms in zip((keys, weights, totals), subtraction_terms)
        ]
        summed = sum_by_key(*cells) if len(cells[0]) else cells
        return [values[summed[1] > 0] for values in summed]


@scratch_scope()
def _grow_top_trees(
    examples: DataFrame,
    binning: Binning,
    splitter: Splitter,
    crown: np.ndarray,
    task_rows: int,
) -> np.ndarray:
    """Split leaves with more than ``task_rows`` sampled rows, level by level."""
    previous_level_df = None
    for depth in range(splitter.max_depth):
        is_large = (
            splitter.may_split(crown)
            & (crown["depth"] == depth)
            & (crown["weight"] > task_rows)
        )
        if not is_large.any():
            break
        if len(crown) + 2 * is_large.sum() > MAX_BROADCAST_NODES:
            raise ValueError(
                "The crown of the trees is too large to broadcast: limit max_depth or raise task_rows."
            )
        previous_level_df = materialize(
            _split_level(
                examples,
                binning,
                splitter,
                _Level.of(crown, is_large),
                previous_level_df,
            )
        )
        crown = apply_splits(
            crown,
            np.sort(
                decode_records(
                    previous_level_df.select("splits").toArrow()["splits"], SPLIT_DTYPE
                ),
                order="node",
            ),
        )
    return crown


def _split_level(
    examples: DataFrame,
    binning: Binning,
    splitter: Splitter,
    level: _Level,
    previous_level_df: DataFrame | None,
) -> DataFrame:
    """Compute the histograms and best ``splits`` of the level's large leaves, reusing the previous level's result.

    Spark sums each cell within and then across partitions, so a task that selects splits reads each cell only once.
    """
    level_bc = broadcast_arrays(examples.sparkSession, level)
    n_cells = len(splitter.column_of)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, targets, row_hashes in _iter_blocks(batches, binning):
            for rows, tree_seeds in _route_to_leaves(
                level_bc.value.crown, level_bc.value.counted, bins
            ):
                histograms = np.zeros((len(tree_seeds), n_cells), complex)
                for chunk in chunks(rows):
                    cells = splitter.cells(bins.take(chunk, axis=0))
                    hashes = row_hashes.take(chunk)
                    increments = 1 + 1j * targets.take(chunk)
                    for histogram, tree_seed in zip(histograms, tree_seeds.values()):
                        update_histogram(
                            histogram,
                            cells,
                            increments * bootstrap_counts(hashes, tree_seed),
                        )
                nonempty = splitter.filled(list(tree_seeds), histograms)
                yield pa.record_batch(
                    [*nonempty, level_bc.value.parent[nonempty[0] // n_cells]],
                    [*_HISTOGRAM_COLUMNS, "parent"],
                )

    def find_best_splits(cells: pa.Table) -> pa.Table:
        nonempty = level_bc.value.histograms(
            *(cells[name].to_numpy() for name in _HISTOGRAM_COLUMNS), n_cells
        )
        splits = (
            splitter.best_splits(*nonempty, level_bc.value.crown["lot"]).tobytes()
            if len(nonempty[0])
            else b""
        )
        return pa.table(
            {
                "splits": [splits],
                **{
                    name: [values] for name, values in zip(_HISTOGRAM_COLUMNS, nonempty)
                },
            }
        )

    histograms_df = (
        examples.mapInArrow(
            build_histograms, "key bigint, weight double, total double, parent bigint"
        )
        .groupBy("key", "parent")
        .agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
    )
    if previous_level_df is not None:
        parent_histograms_df = previous_level_df.select(
            inline(arrays_zip(*_HISTOGRAM_COLUMNS))
        )
        histograms_df = histograms_df.unionByName(
            parent_histograms_df.withColumn("parent", floor(col("key") / n_cells))
        )
    return (
        histograms_df.withColumn("parents", floor(col("parent") / _PARENTS_PER_REDUCER))
        .groupBy("parents")
        .applyInArrow(
            find_best_splits,
            "splits binary, key array<bigint>, weight array<double>, total array<double>",
        )
    )


def _grow_subtrees(
    examples: DataFrame,
    binning: Binning,
    splitter: Splitter,
    crown: np.ndarray,
    is_small: np.ndarray,
    grove: int,
    task_rows: int,
) -> DataFrame:
    """Shuffle the rows of the small top-tree leaves into leaf batches and build each batch's subtrees."""
    spark = examples.sparkSession
    plan = Plan.of(crown, is_small, task_rows, spark.sparkContext.defaultParallelism)
    plan_bc = broadcast_arrays(spark, (crown, *plan))
    row_dtype = np.dtype(
        [("bins", binning.dtype, (len(binning.widths),)), ("target", "f4")]
    )

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, part_ids, batch_ids, task_ids = plan_bc.value
        for bins, targets, row_hashes in _iter_blocks(batches, binning):
            records = (
                np.asarray(np.rec.fromarrays([bins, targets], row_dtype))
                .view("u1")
                .reshape(-1, row_dtype.itemsize)
            )
            for rows, tree_seeds in _route_to_leaves(
                nodes, part_ids != TOP_TREE_PART_ID, bins
            ):
                byte_planes = records.take(rows, axis=0).T.copy()
                hashes = row_hashes.take(rows)
                for batch_id, group in groupby(
                    sorted(tree_seeds, key=batch_ids.item), batch_ids.item
                ):
                    leaf_ids = sorted(group)
                    if content := pack_sampled_rows(
                        byte_planes, hashes, [tree_seeds[leaf] for leaf in leaf_ids]
                    ):
                        yield pa.record_batch(
                            [
                                [task_ids[leaf_ids[0]]],
                                [batch_id],
                                [leaf_ids],
                                [content],
                            ],
                            schema=_SAMPLED_ROWS_SCHEMA,
                        )

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, part_ids, *_ = plan_bc.value
        leaf_batch = LeafBatch(batches, row_dtype)
        for part_id, group in groupby(
            sorted(leaf_batch.leaves, key=part_ids.item), part_ids.item
        ):
            stubs = np.array(sorted(group))
            roots = nodes[stubs]
            roots["outside"] = np.arange(len(stubs))
            yield from build_part_row(
                grove, part_id, stubs, splitter.finish(roots, *leaf_batch.drawn(stubs))
            ).to_batches()

    return (
        examples.mapInArrow(
            route_rows, "task int, crate bigint, twins array<bigint>, content binary"
        )
        .repartitionById(int(plan.task.max()) + 1, "task")
        .groupBy("task", "crate")
        .applyInArrow(build_subtrees, PARTS_SCHEMA)
    )
