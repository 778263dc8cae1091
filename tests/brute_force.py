"""Brute-force reference implementations of the geometric operators, using all pairs of points."""

import numpy as np


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - points, axis=2)


def dbscan(
    points: np.ndarray, radius: float, min_neighbours: int = 5
) -> list[tuple[str, int]]:
    """Return each point's type and cluster label, numbering clusters in order of their first core point."""
    adjacency = pairwise_distances(points) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        label = labels.max() + 1
        frontier = np.arange(len(points)) == seed
        while (frontier := frontier & is_core & (labels < 0)).any():
            labels[frontier] = label
            frontier = adjacency[frontier].any(axis=0)

    def classify_point(index: int) -> tuple[str, int]:
        candidate_labels = labels[adjacency[index] & is_core]
        return (
            ("core" if is_core[index] else "border", candidate_labels.min())
            if len(candidate_labels)
            else ("noise", -1)
        )

    return [classify_point(index) for index in range(len(points))]


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> list[float]:
    def score_point(distances: np.ndarray, label: int) -> float:
        if (labels == label).sum() == 1:
            return 0.0
        intra_dist = distances[labels == label].sum() / ((labels == label).sum() - 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        return (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if intra_dist or inter_dist
            else 0.0
        )

    return [
        score_point(distances, label)
        for distances, label in zip(pairwise_distances(points), labels)
    ]


def principal_axes(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two principal axes of centred features and their explained variance ratios, using SVD."""
    _, singular_values, axes = np.linalg.svd(features, full_matrices=False)
    oriented_axes = [axis * np.sign(max(axis, key=abs)) for axis in axes[:2]]
    return (
        np.array(oriented_axes),
        (singular_values**2 / (singular_values**2).sum())[:2],
    )
