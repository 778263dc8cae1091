"""Partitioning and serialization of the rows shuffled to the tasks that build subtrees.

Trees trained on many rows mostly share their first splits. Leaves reached through the same split conditions in
different trees are *equivalent* (the ``twins`` column): they receive the same rows and differ only in bootstrap
weights. A *leaf batch* (the ``crate`` column) stores those rows once, with a 4-bit weight per equivalent leaf.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forkprint.ml.forest.model import TOP_TREE_PART_ID
from forkprint.ml.forest.nodes import chunks, run_starts, splitmix64, bootstrap_counts

# Target row counts per part and per task, as multiples of the maximum rows per leaf (task_rows).
_PART_SIZE_FACTOR = 1 / 8
_TASK_SIZE_FACTOR = 16


class Plan(NamedTuple):
    """Assignment of each subtree root to a forest ``part``, a leaf batch (``crate``) and a ``task``."""

    part: np.ndarray
    crate: np.ndarray
    task: np.ndarray

    @classmethod
    def of(
        cls, top_nodes: np.ndarray, is_small: np.ndarray, task_rows: int, cores: int
    ) -> "Plan":
        """Sort the small leaves so equivalent ones are adjacent, then balance their rows across tasks.

        A task holds one leaf batch at a time, which has at most slightly more than ``task_rows`` distinct rows.
        """
        path_hashes = _hash_node_paths(top_nodes)
        order = np.lexsort([path_hashes, ~is_small])
        weights = np.where(is_small, top_nodes["weight"], 0).astype("i8")[order]
        total_weight = int(weights.sum())
        part_size = min(int(task_rows * _PART_SIZE_FACTOR), total_weight // cores) + 1
        part_ids = weights.cumsum() // part_size
        task_ids = (
            part_ids
            * cores
            * (total_weight // (cores * _TASK_SIZE_FACTOR * task_rows) + 1)
            // (part_ids[-1] + 1)
        )
        distinct_weights = np.zeros_like(weights)
        group_starts = run_starts(path_hashes[order])
        distinct_weights[group_starts] = weights[group_starts]
        batch_ids = (
            distinct_weights.cumsum()[np.searchsorted(part_ids, part_ids)] // part_size
            + task_ids
        )
        inverse = order.argsort()
        return cls(
            np.where(is_small, part_ids[inverse], TOP_TREE_PART_ID),
            batch_ids[inverse],
            task_ids[inverse].astype("i4"),
        )


def _hash_node_paths(top_nodes: np.ndarray) -> np.ndarray:
    """Hash the split conditions leading to each node. Only used to colocate equivalent leaves, so collisions don't affect the trees."""
    path_hashes = np.zeros(len(top_nodes), "u8")
    for depth in range(top_nodes["depth"].max()):
        parents = np.flatnonzero(
            (top_nodes["depth"] == depth) & (top_nodes["low"] <= top_nodes["high"])
        )
        split_hashes = path_hashes[parents]
        for field in ("column", "low", "high"):
            split_hashes = splitmix64(
                split_hashes ^ top_nodes[field][parents].astype("u8")
            )
        for side in (0, 1):
            path_hashes[top_nodes["outside"][parents] + side] = splitmix64(
                split_hashes + np.uint64(side)
            )
    return path_hashes


def pack_sampled_rows(
    byte_planes: np.ndarray, row_hashes: np.ndarray, tree_seeds: Sequence[np.uint64]
) -> bytes:
    """Serialize the rows sampled by at least one tree, followed by their bootstrap weights, packed two trees per byte.

    ``byte_planes`` stores each byte position of the rows contiguously, which compresses well.
    """
    weights = np.zeros(((len(tree_seeds) + 1) // 2, len(row_hashes)), "u1")
    for hash_chunk, weight_chunk in zip(chunks(row_hashes), chunks(weights.T)):
        for index, tree_seed in enumerate(tree_seeds):
            weight_chunk[:, index // 2] |= (
                bootstrap_counts(hash_chunk, tree_seed).astype("u1") << index % 2 * 4
            )
    sampled = np.flatnonzero(weights.any(axis=0))
    if len(sampled) < len(row_hashes):
        byte_planes = byte_planes.take(sampled, axis=1)
        weights = weights.take(sampled, axis=1)
    return byte_planes.tobytes() + weights.tobytes()


class LeafBatch:
    """Training rows for a set of leaves, decoded from leaf IDs (``twins``) and :func:`pack_sampled_rows` output (``content``)."""

    def __init__(self, batches: Iterable[pa.RecordBatch], row_dtype: np.dtype):
        payloads_by_leaves = defaultdict(list)
        self.leaves = {}
        for batch in batches:
            for leaf_ids, content in zip(batch["twins"].to_pylist(), batch["content"]):
                n_planes = row_dtype.itemsize + (len(leaf_ids) + 1) // 2
                payloads_by_leaves[tuple(leaf_ids)].append(
                    np.frombuffer(content.as_buffer(), "u1").reshape(n_planes, -1)
                )
        for leaf_ids, payloads in payloads_by_leaves.items():
            byte_planes, weights = np.split(np.hstack(payloads), [row_dtype.itemsize])
            records = np.stack(byte_planes, axis=1).ravel().view(row_dtype)
            bins, targets = records["bins"].copy(), records["target"].copy()
            self.leaves |= {
                leaf: (bins, targets, weights[index // 2], index % 2 * 4)
                for index, leaf in enumerate(leaf_ids)
            }

    def drawn(self, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the bootstrap samples for ``leaves`` as arrays of leaf positions, bins, weights and targets."""

        def unpack_leaf(position: int, leaf: int) -> tuple[np.ndarray, ...]:
            bins, targets, packed, shift = self.leaves[leaf]
            weights = packed >> shift & 15
            rows = np.flatnonzero(weights > 0)
            return (
                np.full(len(rows), position),
                bins.take(rows, axis=0),
                weights[rows].astype("f8"),
                targets.take(rows),
            )

        return tuple(
            map(
                np.concatenate,
                zip(*(unpack_leaf(*item) for item in enumerate(leaves.tolist()))),
            )
        )
