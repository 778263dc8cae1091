"""A k-d tree that partitions space into tiles for Spark, and each tile into blocks within a task."""

from collections.abc import Iterator

import numpy as np

_QUERIES_PER_BLOCK = 4096


class KdTree:
    """A k-d tree whose leaves cover all of space, each holding at most ``leaf_size`` distinct ``points``.

    Nodes are numbered so that a parent comes before its children. ``members`` maps each leaf to its
    row indices in ``points``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        unbounded = np.full(points.shape[1], np.inf)
        self.boxes = [(-unbounded, unbounded)]
        self.splits: dict[int, tuple[int, float, int]] = {}
        self.members: dict[int, np.ndarray] = {}
        self._cut(points, leaf_size, [(0, np.arange(len(points)))])

    def subdivide(self, points: np.ndarray, leaf_size: int) -> None:
        """Split leaves until none holds more than ``leaf_size`` of ``points``. Keeps boundaries but not row indices."""
        leaf_ids = self.locate(points)
        order = np.argsort(leaf_ids)
        leaves, starts = np.unique(leaf_ids[order], return_index=True)
        self._cut(
            points, leaf_size, list(zip(leaves.tolist(), np.split(order, starts[1:])))
        )
        self.members = dict.fromkeys(self.members.keys() - self.splits.keys())

    def _cut(
        self, points: np.ndarray, leaf_size: int, stack: list[tuple[int, np.ndarray]]
    ) -> None:
        while stack:
            node, indices = stack.pop()
            node_points = points[indices]
            if len(indices) <= leaf_size or (node_points == node_points[0]).all():
                self.members[node] = indices
                continue
            axis = (
                np.abs(node_points - np.median(node_points, axis=0))
                .sum(axis=0)
                .argmax()
            )
            values = node_points[:, axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            (low, high), left = self.boxes[node], len(self.boxes)
            axis_mask = np.arange(len(low)) == axis
            self.boxes += [
                (low, np.where(axis_mask, threshold, high)),
                (np.where(axis_mask, threshold, low), high),
            ]
            self.splits[node] = (axis, threshold, left)
            stack += [
                (left, indices[values <= threshold]),
                (left + 1, indices[values > threshold]),
            ]

    def locate(self, queries: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each query point."""
        leaf_ids = np.zeros(len(queries), "i4")
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if node not in self.splits:
                leaf_ids[indices] = node
            elif len(indices):
                axis, threshold, left = self.splits[node]
                is_right = queries[indices, axis] > threshold
                stack += [(left, indices[~is_right]), (left + 1, indices[is_right])]
        return leaf_ids

    def lowest_labels(self, leaf_labels: dict[int, int]) -> np.ndarray:
        """Return the minimum label in each node's subtree, given the minimum for each labelled leaf."""
        min_labels = np.full(len(self.boxes), np.iinfo("i8").max)
        min_labels[list(leaf_labels)] = list(leaf_labels.values())
        for node, (_, _, left) in sorted(self.splits.items(), reverse=True):
            min_labels[node] = min_labels[left : left + 2].min()
        return min_labels

    def in_reach(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        labels: np.ndarray | None = None,
        min_labels: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, query indices)`` batches for queries whose search radius intersects the leaf's bounding box.

        Given the query ``labels`` and ``min_labels`` from :meth:`lowest_labels`, subtrees with no label
        lower than the query's are pruned.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if labels is not None:
                indices = indices[labels[indices] > min_labels[node]]
            deltas = queries[indices] - queries[indices].clip(*self.boxes[node])
            indices = indices[np.sqrt((deltas * deltas).sum(axis=1)) <= radii[indices]]
            if node not in self.splits:
                for start in range(0, len(indices), _QUERIES_PER_BLOCK):
                    yield node, indices[start : start + _QUERIES_PER_BLOCK]
            elif len(indices):
                left = self.splits[node][2]
                stack += [(left, indices), (left + 1, indices)]
