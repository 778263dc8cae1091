"""Test blockwise suffix sorting and substring deduplication against brute-force references."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forkprint.llm import queries
from forkprint.llm.suffix_dedup import remove_repeated_bytes
from forkprint.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, BlockwiseSuffixArray
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS
from tests.support import collect_sorted_rows, table

REPEAT_PATTERNS = st.tuples(
    st.lists(st.sampled_from(b"\x00 a\x80\xff"), min_size=1, max_size=5),
    st.integers(1, 90),
)


def assert_equals_brute_force(deduped_df, texts, min_length):
    duplicate_positions = brute_force.find_duplicate_byte_positions(texts, min_length)
    rows = deduped_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        data, removed = (row.text or "").encode(), duplicate_positions[row.doc_id]
        assert [tuple(span) for span in row.spans] == brute_force.positions_to_spans(
            removed
        )
        assert (row.n_bytes, row.n_removed) == (len(data), len(removed))
        assert row.kept_bytes == bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(REPEAT_PATTERNS, max_size=5),
    st.integers(1, 3),
    st.sampled_from([7, 100, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(patterns, n_copies, bucket_size):
    text = (
        b"".join(bytes(pattern) * n_repeats for pattern, n_repeats in patterns)
        * n_copies
    )
    buckets = BlockwiseSuffixArray(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_bucket_size_is_bounded_for_single_repeated_byte():
    buckets = BlockwiseSuffixArray(np.full(20_000, 97, np.uint8)).buckets(
        np.arange(20_000), 1000
    )
    assert max(map(len, buckets)) < 2000


@pytest.mark.parametrize(
    "shard_bytes", [1 << 22, 6000], ids=["plain", "crowded anchors"]
)
def test_edge_case_corpus_matches_brute_force(odd_docs, shard_bytes):
    assert_equals_brute_force(
        remove_repeated_bytes(odd_docs, shard_bytes=shard_bytes),
        dict(EDGE_CASE_ROWS),
        200,
    )


def test_two_letter_alphabet_matches_brute_force(spark):
    rng = random.Random(1)
    texts = {
        doc_id: "".join(rng.choices("aé", k=rng.randint(0, 60))) for doc_id in range(60)
    }
    assert_equals_brute_force(
        remove_repeated_bytes(table(spark, DOCS_SCHEMA, texts.items()), 17, 3000),
        texts,
        17,
    )


def test_finds_duplicates_within_and_across_blocks(spark):
    rng = random.Random(2)
    common, rare, *unique = (rng.randbytes(150).hex() for _ in range(62))
    # The common passage appears ten times in each of the four partitions; the rare one appears once in two of them.
    texts = {
        doc_id: text + (common if doc_id >= 20 else rare if doc_id < 2 else "")
        for doc_id, text in enumerate(unique)
    }
    docs_df = table(spark, DOCS_SCHEMA, texts.items()).repartitionById(
        4, col("doc_id").cast("int")
    )
    assert_equals_brute_force(remove_repeated_bytes(docs_df), texts, 200)


def test_handles_duplicate_rows_invalid_ids_and_column_collisions(spark):
    rows = [
        (1, "abcd"),
        (1, "abcd"),
        (2, "xbcd"),
        (None, "abcd"),
        (3, "abc"),
        (3, "xbc"),
    ]
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, n_bytes string, anchor int",
        [(*row, "old", 7) for row in rows],
    )
    actual = collect_sorted_rows(
        remove_repeated_bytes(docs_df, 3).select(
            "doc_id", "kept_bytes", "n_bytes", "anchor"
        )
    )
    expected = [
        (1, b"a", 4),
        (1, b"a", 4),
        (2, b"x", 4),
        (3, b"abc", 3),
        (3, b"xbc", 3),
        (None, b"abcd", 4),
    ]
    assert actual == [(*row, 7) for row in expected]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_bytes(no_docs).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir, sample_texts):
    expected = []
    for doc_id, removed in sorted(
        brute_force.find_duplicate_byte_positions(sample_texts).items()
    ):
        data = sample_texts[doc_id].encode()
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                len(brute_force.positions_to_spans(removed)),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, small_dir)) == expected
