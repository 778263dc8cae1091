"""Query-aware LSH index for maximum inner product search within one shard of vectors.

Based on Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search" (2015). Each
random projection is stored as a sorted array. A search centres a window on the query's position in each array and
widens all windows iteratively (virtual rehashing). A vector that reaches the collision threshold becomes a candidate
and is scored exactly. The search stops once any better vector would very likely have become a candidate too.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Projections of unit vectors lie in [-1, 1]. This offset lets all sorted arrays share one buffer without a window
# crossing into the next array.
_PROJECTION_SPACING = 16.0
# In standard deviations of a projection. Windows lie in the tails, so with a smaller radius almost no vector reaches
# the collision threshold.
_INITIAL_RADIUS = 1.15
_RADIUS_GROWTH = 1.07
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollisionSettings:
    """Parameters that control the trade-off between recall and search cost.

    A query uses the ``n_windows`` of the ``n_projections`` projections on which its magnitude is largest, because
    random collisions are rare there. A vector becomes a candidate once it falls in ``collision_share`` of the windows.
    The windows widen until even the farthest true neighbour is a candidate with probability ``target_recall``.
    """

    n_projections: int = 512
    n_windows: int = 64
    collision_share: float = 0.35
    target_recall: float = 0.95
    seed: int = 42


def stable_l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, rescaling first to avoid overflow and underflow."""
    scales = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


class CollisionIndex:
    """An index of sorted random projections over a set of vectors.

    The vectors are mean-centred, which preserves the ranking, and mapped onto the unit sphere by adding one dimension.
    This reduces maximum inner product search to nearest neighbour search.
    """

    def __init__(self, vectors: np.ndarray, settings: CollisionSettings):
        self._settings, (self._size, n_dimensions) = settings, vectors.shape
        self._vectors, self._mean = vectors, (vectors / self._size).sum(axis=0)
        self._scale = (
            stable_l2_norms(vectors - self._mean).max()
            + _ROUNDING_TOLERANCE * np.abs(self._mean).sum()
        )
        self._margin = NormalDist().inv_cdf(settings.target_recall)
        centred = (vectors - self._mean) / self._scale
        augmented = np.column_stack(
            [centred, np.sqrt(np.maximum(1 - (centred * centred).sum(axis=1), 0))]
        )

        directions = np.random.default_rng(settings.seed).standard_normal(
            (settings.n_projections, n_dimensions + 1)
        )
        directions /= stable_l2_norms(directions)[:, None]
        self._directions = directions[:, :-1]
        self._spread = 1 / math.sqrt(n_dimensions + 1)
        self._positions = np.empty(settings.n_projections * self._size)
        self._members = np.empty(len(self._positions), np.min_scalar_type(self._size))
        for i, direction in enumerate(directions):
            projected = augmented @ direction
            segment = slice(i * self._size, (i + 1) * self._size)
            self._members[segment] = order = np.argsort(projected)
            self._positions[segment] = projected[order] + i * _PROJECTION_SPACING

    def search(
        self, unit_query: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the candidates and their inner products with the query.

        ``top_scores`` holds the top ``k`` inner products found so far in ascending order, padded with ``-inf``.
        """
        projected = self._directions @ unit_query
        baseline = self._mean @ unit_query
        projection_ids = np.argsort(-np.abs(projected))[: self._settings.n_windows]
        centres = projected[projection_ids] + projection_ids * _PROJECTION_SPACING
        threshold = math.ceil(self._settings.collision_share * len(projection_ids))

        rows = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        collisions = np.zeros(self._size, np.int64)
        radius = _INITIAL_RADIUS * self._spread
        lows = highs = np.searchsorted(self._positions, centres).tolist()
        while sum(map(len, rows)) < self._size and top_scores[
            0
        ] <= baseline + self._scale * (1 + _ROUNDING_TOLERANCE):
            next_lows, next_highs = np.searchsorted(
                self._positions, [centres - radius, centres + radius]
            ).tolist()
            new_members = [
                self._members[start:stop]
                for start, stop in zip(next_lows + highs, lows + next_highs)
            ]
            collisions += np.bincount(np.concatenate(new_members), minlength=self._size)
            rows.append(np.flatnonzero(collisions >= threshold))
            collisions[rows[-1]] = -len(projection_ids)
            scores.append(self._vectors[rows[-1]] @ unit_query)
            top_scores = np.sort(np.concatenate([top_scores, scores[-1]]))[
                -len(top_scores) :
            ]
            cosine = (
                np.clip(top_scores[0] - baseline, -self._scale, self._scale)
                / self._scale
            )
            if (
                self._fewest_collisions(projected[projection_ids], cosine, radius)
                >= threshold - 0.5
            ):
                break
            lows, highs, radius = next_lows, next_highs, radius * _RADIUS_GROWTH
        return np.concatenate(rows), np.concatenate(scores)

    def _fewest_collisions(
        self, centres: np.ndarray, cosine: float, radius: float
    ) -> float:
        """Estimate a lower bound on the collision count of a vector with similarity ``cosine`` to the query.

        The bound holds with probability ``target_recall``. The vector's projection is approximately normal with mean
        ``cosine * centre``; ``tanh(0.85 z)`` approximates the error function.
        """
        offsets = (1 - cosine) * centres
        stddev = self._spread * math.sqrt(1 - cosine * cosine) + _ROUNDING_TOLERANCE
        probs = (
            np.tanh(0.85 * (radius - offsets) / stddev)
            + np.tanh(0.85 * (radius + offsets) / stddev)
        ) / 2
        return probs.sum() - self._margin * math.sqrt(probs @ (1 - probs))
