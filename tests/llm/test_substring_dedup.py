"""Test word-level substring deduplication against a brute-force scan."""

from hashlib import sha256

import pytest

from forkprint.llm import queries
from forkprint.llm.substring_dedup import (
    remove_repeated_windows,
    find_repeated_word_spans,
)
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS
from tests.support import collect_sorted_rows, table


@pytest.mark.parametrize("window", [20, 1])
def test_spans_and_retained_words_match_brute_force(odd_docs, window):
    texts = dict(EDGE_CASE_ROWS)
    duplicates = brute_force.find_duplicate_word_positions(texts, window)
    retained_words = brute_force.remove_duplicate_spans(texts, window)
    rows = remove_repeated_windows(odd_docs, window).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert [tuple(span) for span in row.spans] == brute_force.positions_to_spans(
            duplicates[row.doc_id]
        )
        assert (row.n_words, row.n_removed) == (
            len(brute_force.words(row.text)),
            len(duplicates[row.doc_id]),
        )
        assert brute_force.words(row.kept_text) == retained_words[row.doc_id]
        assert row.n_removed or row.kept_text == row.text


@pytest.mark.parametrize("max_fan_out", [1000, 4], ids=["direct", "relayed"])
def test_spans_match_brute_force_with_small_blocks_and_many_buckets(
    odd_docs, max_fan_out
):
    rows = find_repeated_word_spans(odd_docs, 3, 10_000, max_fan_out).collect()
    duplicates = brute_force.find_duplicate_word_positions(dict(EDGE_CASE_ROWS), 3)
    expected = {
        doc_id: brute_force.positions_to_spans(positions)
        for doc_id, positions in duplicates.items()
        if positions
    }
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in rows} == expected


def test_preserves_whitespace_in_retained_text(spark):
    docs = table(
        spark, DOCS_SCHEMA, [(1, "a b"), (2, "p\n\na b q\tr\na b\n"), (3, " a b ")]
    )
    assert collect_sorted_rows(
        remove_repeated_windows(docs, 2).select("doc_id", "kept_text")
    ) == [
        (1, "a b"),
        (2, "p\n\nq\tr"),
        (3, ""),
    ]


def test_handles_duplicate_rows_edge_case_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b c"),
        (2, "a b c"),
        (None, "a b"),
        (0, "b c"),
        (0, "a b"),
    ]
    docs = table(
        spark,
        f"{DOCS_SCHEMA}, SPANS string, `cut.row` int, row int",
        [(*row, "old", 7, 8) for row in rows],
    )
    deduplicated = remove_repeated_windows(docs, 2)
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "spans",
        "cut.row",
        "row",
        "n_words",
        "n_removed",
        "kept_text",
    ]
    expected = [
        (0, "a b"),
        (0, "b c"),
        (1, "a b"),
        (1, "a b"),
        (2, "c"),
        (2, "c"),
        (None, "a b"),
    ]
    assert collect_sorted_rows(deduplicated.select("doc_id", "kept_text", "row")) == [
        (*row, 8) for row in expected
    ]


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert remove_repeated_windows(no_docs).collect() == []
    deduplicated = remove_repeated_windows(table(spark, DOCS_SCHEMA, [(1, None)]))
    assert collect_sorted_rows(deduplicated.select("n_words", "kept_text")) == [
        (0, None)
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir, sample_texts):
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, retained_words in brute_force.remove_duplicate_spans(
            sample_texts
        ).items()
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, small_dir)) == expected
