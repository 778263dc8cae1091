"""Test trie-based BPE encoding and decoding against the tokenizers library and a naive BPE implementation."""

from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forkprint.llm import bpe, queries
from forkprint.llm.bpe_trie import TrieEncoder
from forkprint.llm.tokenizer_file import DEFAULT_TOKENIZER, parse_tokenizer
from tests.support import get_physical_plan, collect_sorted_rows, table

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"]
)
FRAGMENTS = [
    *"aaaeeth .,'!1\n\t\x1c\x85\u00a0\u0301ÉßİΣ語😀",
    "'s",
    "'LL",
    "ing",
    "</w>",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@cache
def encoders(path: Path) -> tuple[bpe.TextEncoder, Tokenizer]:
    return bpe.TextEncoder(
        parse_tokenizer(path.read_text("utf-8"))
    ), Tokenizer.from_file(str(path))


def assert_encoding_matches_reference(path: Path, texts: list[str]) -> None:
    encoder, reference = encoders(path)
    actual = [
        ids
        for batch in encoder.in_slices(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer_dir, name, texts):
    assert_encoding_matches_reference(tokenizer_dir / name, texts)


def test_encoding_matches_reference_for_latin_characters_and_full_vocabulary(
    tokenizer_dir,
):
    tokens = [
        token.removesuffix("</w>")
        for token in encoders(tokenizer_dir / DEFAULT_TOKENIZER)[1].get_vocab()
    ]
    latin_texts = [f"a{c}b {c} .{c}{c}1 '{c}" for c in map(chr, range(0x260))]
    assert_encoding_matches_reference(
        tokenizer_dir / DEFAULT_TOKENIZER, latin_texts + tokens
    )


@settings(deadline=None, max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12))
def test_trie_encoder_matches_naive_bpe_for_arbitrary_merges(raw_pairs):
    merges = list(
        {
            (a % (2 + n), b % (2 + n)): 2 + n
            for n, (a, b) in reversed(list(enumerate(raw_pairs)))
        }.items()
    )
    merges.sort(key=lambda merge: merge[1])
    words = [
        bytes(word) for length in range(1, 8) for word in product((0, 1), repeat=length)
    ]

    def apply_merges(tokens: list[int]) -> list[int]:
        for pair, merged in merges:
            for pos in range(len(tokens)):
                if tuple(tokens[pos : pos + 2]) == pair:
                    tokens[pos : pos + 2] = [merged]
        return tokens

    encoder = TrieEncoder({0: 0, 1: 1}, [(*pair, merged) for pair, merged in merges])
    assert encoder.encode(pa.array(words)).to_pylist() == [
        apply_merges(list(word)) for word in words
    ]


@PARAMETRIZE_TOKENIZERS
def test_round_trip_matches_reference_on_edge_case_corpus(
    odd_docs, tokenizer_dir, name
):
    path = str(tokenizer_dir / name)
    reference = encoders(tokenizer_dir / name)[1]
    docs = odd_docs.union(odd_docs).selectExpr("*", "'old' AS ids", "7 AS decoded")
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert name == DEFAULT_TOKENIZER or row.decoded == (row.text or "")


def test_handles_unknown_ids_and_empty_input(spark, no_docs):
    df = table(
        spark,
        "n int, ids array<int>",
        [(1, None), (2, []), (3, [0, None, -5, 10**6, 256])],
    )
    assert collect_sorted_rows(bpe.decode(df).drop("ids")) == [
        (1, ""),
        (2, ""),
        (3, "! !</w>"),
    ]
    assert bpe.decode(bpe.encode(no_docs)).collect() == []


def test_rejects_non_bpe_tokenizer():
    with pytest.raises(ValueError, match="BPE"):
        parse_tokenizer('{"model": {"type": "Unigram"}}')


def test_query_matches_reference_on_sample_corpus(
    spark, small_dir, sample_texts, tokenizer_dir
):
    reference = encoders(tokenizer_dir / DEFAULT_TOKENIZER)[1]
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = reference.encode(text, add_special_tokens=False).ids
        results = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(result.encode()).hexdigest() for result in results),
            )
        )
    digests = queries.bpe_round_trip(spark, small_dir)
    assert collect_sorted_rows(digests) == expected
    assert (
        "Exchange" not in get_physical_plan(digests)
        and get_physical_plan(digests).count("there_and_back(") == 1
    )
