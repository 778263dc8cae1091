"""Finds shared passages (token n-grams) in the concatenated token streams of pages from one host."""

import numpy as np
import pyarrow as pa

from forkprint.llm import buffers
from forkprint.llm.html_blocks import Block
from forkprint.llm.suffix_sort import rank_by_prefix_doubling

PASSAGE_TOKENS = 8

_PASSAGE_HASH_BASE = 0x9E3779B97F4A7C15


class TokenStream:
    """The concatenated tokens of a set of pages. Each block contributes its element followed by its words.

    A passage is any eight consecutive tokens within one page. Short blocks are padded to the passage length so that
    they match wherever the whole block recurs.
    """

    def __init__(self, pages: list[list[Block]]):
        block_texts = [
            f"<{block.element}> {block.text}"
            + " </>" * (PASSAGE_TOKENS - 2 - block.text.count(" "))
            for page in pages
            for block in page
        ]
        data, offsets = buffers.flatten_bytes(pa.array(block_texts, pa.large_string()))
        word_starts, word_stops, self._block_bounds = buffers.find_word_bounds(
            data, offsets
        )
        self._tokens = buffers.hash_words(data, word_starts, word_stops)
        page_bounds = self._block_bounds[
            buffers.lengths_to_offsets([len(page) for page in pages])
        ]
        n_passages = np.maximum(np.diff(page_bounds) - PASSAGE_TOKENS + 1, 0)
        self._starts = buffers.concat_ranges(page_bounds[:-1], n_passages)
        self._page_of = np.repeat(np.arange(len(pages)), n_passages)
        self._n_pages = len(pages)

    def names(self) -> np.ndarray:
        """Return a hash of each passage that identifies it across streams."""
        return buffers.RollingHash(PASSAGE_TOKENS, _PASSAGE_HASH_BASE)(self._tokens)[
            self._starts
        ].view(np.int64)

    def pages_per_passage(self) -> np.ndarray:
        """Count the distinct pages containing each passage. Its occurrences form one interval of the suffix array."""
        intervals = rank_by_prefix_doubling(self._tokens, depth=PASSAGE_TOKENS)[
            self._starts
        ]
        return self._distinct_pages(intervals, self._page_of, len(self._tokens))[
            intervals
        ]

    def locate(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the passages found in ``sorted_hashes``, and the index of each match in that array."""
        hashes = self.names()
        indices = np.searchsorted(sorted_hashes, hashes)
        is_match = (np.append(sorted_hashes, 0)[indices] == hashes) & (
            indices < len(sorted_hashes)
        )
        return is_match, indices[is_match]

    def pages_with(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Count the distinct pages containing each passage in ``sorted_hashes``."""
        is_match, match_indices = self.locate(sorted_hashes)
        return self._distinct_pages(
            match_indices, self._page_of[is_match], len(sorted_hashes)
        )

    def per_block(self, counts: np.ndarray) -> np.ndarray:
        """Return, for each block, the largest ``n`` such that passages with a count of at least ``n`` cover 80% of it."""
        start_counts = np.zeros(len(self._tokens), np.int64)
        start_counts[self._starts] = counts
        max_counts = start_counts.copy()
        for shift in range(1, PASSAGE_TOKENS):
            np.maximum(
                max_counts[shift:], start_counts[:-shift], out=max_counts[shift:]
            )
        block_sizes = np.diff(self._block_bounds)
        stride = max_counts.max(initial=0) + 1
        sorted_keys = np.sort(
            np.repeat(np.arange(len(block_sizes)) * stride, block_sizes) + max_counts
        )
        return sorted_keys[self._block_bounds[:-1] + block_sizes // 5] % stride

    def _distinct_pages(
        self, group_ids: np.ndarray, page_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        pair_keys = np.sort(group_ids * self._n_pages + page_ids)
        return np.bincount(
            pair_keys[buffers.mark_run_starts(pair_keys)] // self._n_pages,
            minlength=n_groups,
        )
