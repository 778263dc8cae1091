"""Suffix sorting within one task, based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007)."""

import math
from collections.abc import Iterator

import numpy as np

from forkprint.llm.buffers import mark_duplicate_runs, mark_run_starts

PERIOD = 64
# A minimum difference cover modulo 64: every residue is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLES_PER_BUCKET = 32


def substring_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view of ``width`` bytes at each position of ``data``, zero-padded at the end."""
    return np.ndarray(
        len(data),
        f"S{width}",
        np.concatenate([data, np.zeros(width, np.uint8)]),
        strides=1,
    )


def rank_by_prefix_doubling(
    symbols: np.ndarray, stride: int = 1, depth: float = math.inf
) -> np.ndarray:
    """Compute the suffix array rank of each sequence ``symbols[i::stride]`` by prefix doubling.

    At most ``depth`` symbols are compared, where ``depth`` is a power of two. Remaining ties share their lowest rank.
    """
    n, prefix_len = len(symbols), 1
    order = np.argsort(symbols)
    is_run_start = mark_run_starts(symbols[order])
    positions = np.arange(n)
    ranks = np.empty(n, np.int64)
    while True:
        ranks[order] = np.maximum.accumulate(np.where(is_run_start, positions, 0))
        is_tied = mark_duplicate_runs(is_run_start)
        if prefix_len >= depth or not is_tied.any():
            return ranks
        order = order[is_tied]
        positions = positions[is_tied]
        shifted = order + prefix_len * stride
        keys = ranks[order] * 2 * n + np.where(
            shifted < n, n + ranks[np.minimum(shifted, n - 1)], n - 1 - order
        )
        key_order = np.argsort(keys)
        order = order[key_order]
        is_run_start = mark_run_starts(keys[key_order])
        prefix_len = 2 * prefix_len


class BlockwiseSuffixArray:
    """Generates the suffix array of a text one bucket at a time, without materializing the whole array.

    Only the suffixes at difference cover positions (9 in 64) are ranked up front. For any two positions, a common
    shift below 64 moves both to sampled positions. Two suffixes with the same first 64 bytes can therefore be ordered
    by comparing two sample ranks, regardless of the length of their common prefix.
    """

    def __init__(self, data: np.ndarray):
        n_periods = len(data) // PERIOD + 2
        self._prefixes = substring_view(
            np.pad(data, (0, n_periods * PERIOD - len(data))), PERIOD
        )
        self._random = np.random.default_rng(0)

        residues = np.arange(PERIOD)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self._shifts = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._slots = np.searchsorted(DIFFERENCE_COVER, residues)
        samples = (np.arange(n_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        self._sample_ranks = rank_by_prefix_doubling(
            self._prefixes[samples], len(DIFFERENCE_COVER)
        )

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield ``suffixes`` in lexicographic order, in buckets of about ``bucket_size``."""
        if len(suffixes) <= bucket_size:
            yield self._sorted(suffixes)
            return
        n_buckets = math.ceil(len(suffixes) / bucket_size)
        step = min(_SAMPLES_PER_BUCKET, len(suffixes) // n_buckets)
        splitters = self._sorted(
            self._random.choice(suffixes, step * n_buckets, replace=False)
        )[step::step]
        bucket_ids = np.concatenate(
            [
                self._bucket_of(chunk, splitters)
                for chunk in np.array_split(suffixes, n_buckets)
            ]
        )
        for bucket_id in range(n_buckets):
            yield self._sorted(suffixes[bucket_ids == bucket_id])

    def _rank(self, samples: np.ndarray) -> np.ndarray:
        return self._sample_ranks[
            samples // PERIOD * len(DIFFERENCE_COVER) + self._slots[samples % PERIOD]
        ]

    def _break_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes with the same first 64 bytes: -1 where ``left`` is smaller, 0 if equal, otherwise 1."""
        shift = self._shifts[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _bucket_of(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        prefixes = self._prefixes[suffixes]
        boundaries = self._prefixes[splitters]
        bucket_ids = np.searchsorted(boundaries, prefixes)
        pending = np.arange(len(suffixes))
        while len(pending := pending[bucket_ids[pending] < len(splitters)]):
            pending = pending[boundaries[bucket_ids[pending]] == prefixes[pending]]
            pending = pending[
                self._break_tie(suffixes[pending], splitters[bucket_ids[pending]]) > 0
            ]
            bucket_ids[pending] += 1
        return bucket_ids.astype(np.min_scalar_type(len(splitters)))

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first 64 bytes, then quicksort all tied groups at once by sample rank."""
        prefixes = self._prefixes[suffixes]
        order = np.argsort(prefixes)
        suffixes, is_run_start, positions = (
            suffixes[order],
            mark_run_starts(prefixes[order]),
            np.arange(len(suffixes)),
        )
        while (is_tied := mark_duplicate_runs(is_run_start)).any():
            positions = positions[is_tied]
            is_run_start = is_run_start[is_tied]
            ties = suffixes[positions]
            group_ids = np.cumsum(is_run_start) - 1
            starts = np.flatnonzero(is_run_start)
            pivots = ties[
                self._random.integers(starts, np.append(starts[1:], len(ties)))
            ]
            sort_keys = 3 * group_ids + self._break_tie(ties, pivots[group_ids])
            order = np.argsort(sort_keys)
            suffixes[positions], is_run_start = ties[order], mark_run_starts(
                sort_keys[order]
            )
        return suffixes
