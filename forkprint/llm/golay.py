"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its *nearest codeword*. A word at distance 3
from it has five more codewords at distance 4. These one or six codewords are the word's *neighbours*. Then

* words within distance 1 have each other's nearest codeword among their neighbours, and
* words within distance 2 share a neighbour.

A fingerprint is split into three segments. By the pigeonhole principle, four bit errors either leave one segment
exact and another with at most two, or are distributed as (1, 1, 2) or fewer.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SEGMENT_PAIRS = ((1, 2), (0, 2), (0, 1))


class GolayKeys:
    """Generates blocking keys using the Golay code's syndrome decoding table."""

    def __init__(self):
        correctable, weight_four = (
            np.array(
                [
                    sum(1 << bit for bit in bits)
                    for n in weights
                    for bits in combinations(range(_WORD_BITS), n)
                ]
            )
            for weights in ((0, 1, 2, 3), (4,))
        )
        self._errors = np.empty((1 << _CHECK_BITS, 6), np.int64)
        self._errors[_compute_syndromes(correctable)] = correctable[:, None]
        weight_four = weight_four[
            np.argsort(_compute_syndromes(weight_four), kind="stable")
        ].reshape(-1, 5)
        self._errors[_compute_syndromes(weight_four[:, 0]), 1:] = weight_four

    def neighbours(self, words: np.ndarray) -> np.ndarray:
        """Return the 12-bit indices of each word's six neighbours, nearest first. A single neighbour is repeated."""
        return (
            words[..., None] ^ self._errors[_compute_syndromes(words)]
        ) >> _CHECK_BITS

    def coarse(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return 33 coarse keys per fingerprint. Fingerprints within Hamming distance 4 share at least one.

        Each key combines the nearest codeword of one segment with a neighbour of another.
        """
        neighbours = self.neighbours(_split_segments(fingerprints))
        keys = []
        for pair_id, (first, second) in enumerate(_SEGMENT_PAIRS):
            left = (pair_id << _INDEX_BITS | neighbours[:, first]) << _INDEX_BITS
            right = neighbours[:, second]
            keys += [left[:, :1] | right, left[:, 1:] | right[:, :1]]
        return np.hstack(keys)

    def fine(self, fingerprints: np.ndarray, coarse_keys: np.ndarray) -> np.ndarray:
        """Refine each coarse key into eight much more selective keys, without losing any pair that depends on it.

        Such a pair either shares a neighbour of the third segment, or matches exactly on one of the key's two segments.
        """
        segments = _split_segments(fingerprints)
        third = coarse_keys >> 2 * _INDEX_BITS
        key_segments = np.take_along_axis(
            segments, np.array(_SEGMENT_PAIRS)[third], axis=1
        )
        subkeys = np.hstack(
            [self.neighbours(segments[np.arange(len(third)), third]), key_segments]
        )
        subkey_types = np.array([1] * 6 + [2, 3])
        return (
            subkey_types << _WORD_BITS | subkeys
        ) << 2 * _INDEX_BITS + 2 | coarse_keys[:, None]


def _split_segments(fingerprints: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [fingerprints >> shift & (1 << n_bits) - 1 for shift, n_bits in _SEGMENTS]
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words
