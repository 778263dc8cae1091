"""Helpers for the NumPy steps that run inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The Euclidean distances between two small blocks of points."""
    squares = np.zeros((len(points), len(others)))
    for mine, theirs in zip(points.T, others.T):
        difference = mine[:, None] - theirs
        squares += difference * difference
    return np.sqrt(squares)
