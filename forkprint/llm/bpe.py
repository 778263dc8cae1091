"""Byte-pair encoding and decoding of a text column, with the results of the ``tokenizers`` library.

Both are narrow steps: nothing is shuffled, and the only broadcast is the vocabulary. A task reduces each block of
texts to its distinct words, encodes these along their trie, and lays the encodings out again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from forkprint.llm import buffers
from forkprint.llm.bpe_trie import TrieEncoder
from forkprint.llm.frames import (
    wrap_row,
    nondeterministic_arrow_udf,
    get_struct_fields,
    null_to_empty,
    unwrap_row,
)
from forkprint.llm.tokenizer_file import (
    SPECIAL_TOKEN_MARKER,
    WordSplitter,
    bytes_of,
    broadcast_tokenizer,
)

_BLOCK_BYTES = 16 << 20
_CHUNK_BYTES_PER_BATCH = 1 << 18
_TOKENS_PER_BATCH = 1 << 19


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add the token ``ids`` of every row's whole ``text``. A null text has none.

    No special tokens are added; one that is spelt out in a text gets its id. Rows are encoded each on its own.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer.value)
        for texts in batches:
            yield from encoder.in_slices(texts)

    return docs.withColumn(
        "ids",
        nondeterministic_arrow_udf(token_ids, "array<int>")(null_to_empty("text")),
    )


def decode(rows: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add the text of every row's ``ids`` as ``decoded``, special tokens included.

    A tokenizer without a decoder gives its tokens joined by spaces. Null and unknown ids are skipped, and a null
    list gives the empty text.
    """
    tokenizer = broadcast_tokenizer(rows.sparkSession, tokenizer_path)

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = TextDecoder(tokenizer.value)
        for lists in batches:
            lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
            yield from (
                decoder.decode(lists[part])
                for part in buffers.slice_by_weight(lengths, _TOKENS_PER_BATCH)
            )

    return rows.withColumn("decoded", arrow_udf(texts, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``decode(encode(docs))`` in one Python worker instead of two: what a model gets to see of every text."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer.value)
        decoder = TextDecoder(tokenizer.value)
        for texts in batches:
            for ids in encoder.in_slices(texts):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

    both = nondeterministic_arrow_udf(there_and_back, "ids array<int>, decoded string")
    return unwrap_row(
        wrap_row(docs).withColumn("both", both(null_to_empty("row.text"))),
        **get_struct_fields("both", "ids", "decoded")
    )


class TextEncoder:
    """Encodes columns of text inside a task."""

    def __init__(self, tokenizer: dict):
        self._splitter = WordSplitter(tokenizer)
        self._trie = TrieEncoder(tokenizer["symbol_tokens"], tokenizer["merges"])
        self._specials = pa.array(
            [SPECIAL_TOKEN_MARKER + name.encode() for name in tokenizer["specials"]],
            pa.binary(),
        )
        self._special_ids = pa.array(
            [[token] for token in tokenizer["specials"].values()], pa.list_(pa.int32())
        )

    def in_slices(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of consecutive slices of the non-null ``texts``."""
        for part in buffers.iter_text_slices(texts, _BLOCK_BYTES):
            yield from self._encode_block(texts[part])
            # Workers outlive their tasks, and would otherwise each hold on to a block's worth of memory.
            pa.default_memory_pool().release_unused()

    def _encode_block(self, block: pa.Array) -> Iterator[pa.ListArray]:
        chunks_of_text, chunks = _dictionary_encode_lists(self._splitter.chunks(block))
        parts = buffers.iter_text_slices(chunks, _CHUNK_BYTES_PER_BATCH)
        words_of_chunk, words = _dictionary_encode_lists(
            pa.concat_arrays(self._splitter.words(chunks[part]) for part in parts)
        )
        ids_of_chunk = _expand_indices(words_of_chunk, self._ids_of(words))
        for part in buffers.iter_text_slices(block):
            yield _expand_indices(chunks_of_text[part], ids_of_chunk)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        encodings = pa.concat_arrays([self._special_ids, self._trie.encode(words)])
        ordinary = pa.array(
            np.arange(len(self._specials), len(encodings), dtype=np.int32)
        )
        return encodings.take(pc.coalesce(pc.index_in(words, self._specials), ordinary))


class TextDecoder:
    """Decodes columns of token ids inside a task."""

    def __init__(self, tokenizer: dict):
        spellings = tokenizer["spellings"]
        as_bytes = tokenizer["decodes_bytes"]
        spell, self._separator = (bytes_of, b"") if as_bytes else (str.encode, b" ")
        self._unknown = max(spellings) + 1
        self._tokens = pa.array(
            [
                spell(spellings[n]) if n in spellings else None
                for n in range(self._unknown + 1)
            ]
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        spelt = self._tokens.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        known_before = buffers.lengths_to_offsets(
            spelt.is_valid().to_numpy(zero_copy_only=False)
        )
        known = pa.ListArray.from_arrays(
            known_before[buffers.lengths_to_offsets(lengths)], spelt.drop_null()
        )
        joined = pc.binary_join(known, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """The lists with numbers in place of their items, and the distinct items that the numbers stand for."""
    items = lists.flatten().dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, items.indices), items.dictionary


def _expand_indices(lists: pa.ListArray, meanings: pa.ListArray) -> pa.ListArray:
    """Replace every number in ``lists`` by the items that ``meanings`` has for it."""
    expanded = meanings.take(lists.flatten())
    bounds = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        expanded.offsets.take(bounds - bounds[0]), expanded.values
    )
