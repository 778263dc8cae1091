"""Test minimum bin slack packing against exhaustive search, and packed sequences against the reference tokenizer."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forkprint.llm import packing, queries
from forkprint.llm.tokenizer_file import DEFAULT_TOKENIZER
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import table

CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def pieces_of(tokenizer_dir):
    """Return a function that tokenizes a text and splits it into ``(piece, start, length, ids)`` chunks."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))

    def split_into_chunks(text: str | None, capacity: int = 2048) -> list[tuple]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(ids, range(capacity, len(ids), capacity))
        return [
            (n, n * capacity, len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]

    return split_into_chunks


def count_contiguous_sequences(chunks, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_uses_fewer_sequences_than_first_fit_decreasing():
    assert (
        sum(
            n
            for _, n in packing.generate_packing_patterns(
                Counter([4, 4, 3, 3, 3, 3]), 10
            )
        )
        == 2
    )


def test_packs_large_corpus_with_few_patterns_and_little_padding():
    rng = random.Random(0)
    length_counts = {
        length: int(rng.uniform(1, 2) * 10**9 * math.exp(-length / 600))
        for length in range(1, 2049)
    }
    patterns = list(packing.generate_packing_patterns(length_counts, 2048))
    packed_counts = Counter()
    for pattern, n_sequences in patterns:
        packed_counts.update(
            {length: n_chunks * n_sequences for length, n_chunks in pattern.items()}
        )
    assert packed_counts == length_counts and len(patterns) < 3 * 2048
    assert (
        sum(n for _, n in patterns)
        < 1.0001 * sum(length * n for length, n in length_counts.items()) / 2048
    )


@pytest.mark.parametrize("capacity", [2048, 100])
def test_sequences_contain_each_token_exactly_once(
    odd_docs, pieces_of, capacity, many_tasks
):
    packed = packing.pack(
        packing.tokenize_and_split(odd_docs, capacity=capacity), capacity
    )
    chunks = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    expected = [
        (doc_id, *chunk)
        for doc_id, text in EDGE_CASE_ROWS
        for chunk in pieces_of(text, capacity)
    ]
    assert sorted(tuple(row)[:5] for row in chunks) == sorted(expected)
    assert count_contiguous_sequences(chunks, capacity) == len(sequences)
    for row in chunks:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, 0, 3, "x", 9)] * 4 + [(None, 0, 4, "x", 9)] * 2
    chunks = packing.pack(
        table(spark, f"{CHUNKS_SCHEMA}, offset string, serial int", rows), 10
    ).collect()
    assert (
        len(chunks) == 6
        and count_contiguous_sequences(chunks, 10) == 2
        and {row.serial for row in chunks} == {9}
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert packing.pack(packing.tokenize_and_split(no_docs)).collect() == []
    with pytest.raises(ValueError, match="1 to 10"):
        packing.pack(table(spark, CHUNKS_SCHEMA, [(1, 0, 11), (2, 0, None)]), 10)


def test_query_packs_sample_corpus(spark, small_dir, sample_texts, pieces_of):
    chunks = queries.sequence_packing(spark, small_dir).collect()
    expected = [
        (doc_id, *chunk[:3], zlib.crc32(chunk[3]))
        for doc_id, text in sample_texts.items()
        for chunk in pieces_of(text)
    ]
    assert sorted(tuple(row)[:5] for row in chunks) == sorted(expected)
    assert (
        count_contiguous_sequences(chunks, 2048)
        <= math.ceil(sum(row.length for row in chunks) / 2048) + 1
    )
