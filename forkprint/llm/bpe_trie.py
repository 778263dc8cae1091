"""Batch byte-pair encoding of words by depth-first traversal of their trie.

Dropping the last token of an encoding gives the encoding of the remaining prefix, so each trie node only stores the
last token of its prefix. This is the unique token ending at the node that BPE would leave adjacent to the last token
of the preceding prefix. Shared prefixes are therefore encoded once, and no merges are replayed.
"""

import math
from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forkprint.llm import buffers

# A symbol is a byte value. This offset is added to a word's last byte if the vocabulary has end-of-word markers.
WORD_END = 256

_NO_TOKEN = -1
_MAX_CACHE_SIZE = 1 << 19


class _BoundedCache(dict):
    """Memoizes a function, clearing all entries when the size limit is reached."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: tuple):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        result = self[key] = self._function(*key)
        return result


class _Vocabulary:
    """BPE vocabulary with suffix matching and token pair compatibility checks."""

    def __init__(
        self, symbol_tokens: Mapping[int, int], merges: Iterable[tuple[int, int, int]]
    ):
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._origins = {token: (-1, token, token) for token in symbol_tokens.values()}
        token_texts = {token: chr(symbol) for symbol, token in symbol_tokens.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable merges: if the two tokens are never adjacent, the merged token is never emitted.
            if (
                left in token_texts
                and right in token_texts
                and self.stay_apart(left, right)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._origins[merged], self._merge_ranks[left, right] = (
                    rank,
                    left,
                    right,
                ), rank
        self._tokens = {text: token for token, text in token_texts.items()}
        self._beginnings = {
            text[: i + 1] for text in self._tokens for i in range(len(text))
        }

    def step(self, suffix: str, symbol: int) -> tuple[str, list[tuple[int, int]]]:
        """Append ``symbol`` and return the longest suffix that is a token prefix, with the tokens that end there.

        Tokens are returned as ``(token, length)`` pairs, longest first.
        """
        suffix += chr(symbol)
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        candidates = (suffix[i:] for i in range(len(suffix)))
        return suffix, [
            (self._tokens[candidate], len(candidate))
            for candidate in candidates
            if candidate in self._tokens
        ]

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated text of the two tokens as exactly ``left`` and ``right``.

        Undoes their merges in reverse rank order, checking that no merge across the boundary would take priority.
        """
        next_rank = math.inf
        while left != _NO_TOKEN:
            if self._merge_ranks.get((left, right), math.inf) < next_rank:
                return False
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                next_rank, left = left_rank, left_end
            elif right_rank >= 0:
                next_rank, right = right_rank + 1, right_start
            else:
                break
        return True


class TrieEncoder:
    """BPE word encoder built from base ``symbol_tokens`` and rank-ordered ``(left, right, merged)`` ``merges``."""

    def __init__(
        self, symbol_tokens: Mapping[int, int], merges: Iterable[tuple[int, int, int]]
    ):
        self._marks_ends = WORD_END in symbol_tokens
        vocabulary = _Vocabulary(symbol_tokens, merges)
        self._steps = _BoundedCache(vocabulary.step)
        self._neighbours = _BoundedCache(vocabulary.stay_apart)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct and non-empty."""
        order = pc.sort_indices(words).to_numpy()
        depths, symbols, terminal_nodes = self._trie(words.take(order))
        last_tokens, backpointers = self._walk(depths, symbols)

        nodes = terminal_nodes[np.argsort(order)]
        active_words = np.arange(len(words))
        token_counts = np.zeros(len(words), np.int64)
        backtrack_steps = []
        while len(nodes):
            token_counts[active_words] += 1
            backtrack_steps.append((active_words, last_tokens[nodes]))
            nodes = backpointers[nodes]
            active_words = active_words[nodes >= 0]
            nodes = nodes[nodes >= 0]
        offsets = buffers.lengths_to_offsets(token_counts)
        ids = np.empty(offsets[-1], np.int32)
        for from_end, (word_indices, tokens) in enumerate(backtrack_steps, 1):
            ids[offsets[word_indices + 1] - from_end] = tokens
        return pa.ListArray.from_arrays(offsets, ids)

    def _trie(
        self, sorted_words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the trie, returning node depths and symbols in depth-first order, and each word's terminal node.

        Each word adds one node per symbol after its longest common prefix (LCP) with the previous word.
        """
        data, offsets = buffers.flatten_bytes(sorted_words)
        lengths = np.diff(offsets)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += WORD_END * self._marks_ends
        lcp = np.zeros(len(lengths), np.int64)
        matching = np.arange(1, len(lengths))
        while len(matching := matching[lcp[matching] < lengths[matching - 1]]):
            depth = lcp[matching]
            matching = matching[
                symbols[offsets[matching] + depth]
                == symbols[offsets[matching - 1] + depth]
            ]
            lcp[matching] += 1
        n_new_nodes = lengths - lcp
        return (
            buffers.concat_ranges(lcp, n_new_nodes),
            symbols[buffers.concat_ranges(offsets[:-1] + lcp, n_new_nodes)],
            np.cumsum(n_new_nodes) - 1,
        )

    def _walk(
        self, depths: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token of each node's prefix, and a backpointer to the node where the previous token ends."""
        last_tokens, backpointers = np.empty((2, len(depths)), np.int32)
        tokens_view = memoryview(last_tokens)
        backpointers_view = memoryview(backpointers)
        transitions = self._steps
        is_compatible = self._neighbours
        path = [("", _NO_TOKEN, -1)] * (depths.max(initial=0) + 2)
        for node, (depth, symbol) in enumerate(
            zip(memoryview(depths + 1), memoryview(symbols))
        ):
            suffix, candidates = transitions[path[depth - 1][0], symbol]
            for token, length in candidates:
                _, prev_token, prev_node = path[depth - length]
                if is_compatible[prev_token, token]:
                    break
            path[depth] = (suffix, token, node)
            tokens_view[node], backpointers_view[node] = token, prev_node
        return last_tokens, backpointers
