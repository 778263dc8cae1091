"""Trained trees in a layout optimised for fast traversal."""

from typing import NamedTuple

import numpy as np


class Routes(NamedTuple):
    """The split conditions of all nodes, one array per field. A bin is inside if ``low <= bin < low + width``."""

    column: np.ndarray
    low: np.ndarray
    width: np.ndarray
    outside: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, bin_dtype: np.dtype) -> "Routes":
        """Build routes from ``nodes``. ``bin_dtype`` is unsigned, so a bin below ``low`` wraps and falls outside."""
        low = nodes["low"].astype(bin_dtype)
        width = (nodes["high"] - nodes["low"] + 1).astype(bin_dtype)
        return cls(
            nodes["column"].astype(np.intp),
            low,
            width,
            nodes["outside"].astype(np.intp),
        )

    def leaves(self, bins: np.ndarray, root: int | np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches from ``root``, which is a single node index or one per row."""
        flat_bins = bins.ravel()
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        node_ids = np.full(len(bins), root)
        while (width := self.width.take(node_ids)).any():
            row_bins = flat_bins.take(row_offsets + self.column.take(node_ids))
            node_ids = self.outside.take(node_ids) + (
                row_bins - self.low.take(node_ids) < width
            )
        return node_ids


def distinct_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``bins``, sorted so adjacent rows take similar paths, and the inverse indices."""
    row_bytes = bins.view(np.dtype((np.void, bins.shape[1] * bins.itemsize))).ravel()
    _, first_indices, inverse_indices = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return bins.take(first_indices, axis=0), inverse_indices
