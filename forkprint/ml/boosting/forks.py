"""Route rows to selected nodes of a partial tree with vectorized bin comparisons, which are cheaper than lookups."""

from __future__ import annotations

import numpy as np

# Either a leaf label or a split: (column, low bin, high bin, out-of-range subtree, in-range subtree).
type Fork = np.unsignedinteger | tuple[int, int, int, Fork, Fork]


def tree_to_splits(tree: np.ndarray, selected_leaves: np.ndarray) -> Fork:
    """Convert a tree to nested splits. ``selected_leaves`` are labeled from 1, and all other leaves are labeled 0."""
    leaf_labels = np.zeros(len(tree), np.min_scalar_type(len(selected_leaves)))
    leaf_labels[selected_leaves] = np.arange(len(selected_leaves)) + 1
    splits = tree[["column", "low", "high", "outside"]].tolist()

    def build_subtree(node: int) -> Fork:
        column, low, high, outside = splits[node]
        return (
            (column, low, high, build_subtree(outside), build_subtree(outside + 1))
            if low <= high
            else leaf_labels[node]
        )

    return build_subtree(0)


def places(node: Fork, columns: np.ndarray) -> np.ndarray | np.unsignedinteger:
    """Return each row's leaf label from column-major bin indices, or a scalar label if ``node`` is a leaf."""
    if not isinstance(node, tuple):
        return node
    column, low, high, *children = node
    outside, inside = (places(child, columns) for child in children)
    in_range = columns[column] <= high
    if low:
        in_range &= columns[column] >= low
    # Branchless equivalent of np.where(in_range, inside, outside).
    return in_range.view("u1") * (outside ^ inside) ^ outside
