"""Deduplicate word windows across the corpus using Rabin-Karp hashes, keeping the first occurrence.

Every window gets two rolling hashes: one selects its shuffle bucket, and the other identifies it within that bucket.
Buckets grow in number rather than in size, so the collision probability per window stays at about 2**-42 regardless
of corpus size. Each block of documents is deduplicated locally before the shuffle, so even a passage that appears
in a third of all documents is shuffled only once per block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from forkprint.llm import buffers, parcels
from forkprint.llm.buffers import SPANS_SCHEMA, RollingHash, mark_run_starts
from forkprint.llm.frames import (
    nondeterministic_arrow_udf,
    get_texts_with_unique_ids,
    null_to_empty,
    compute_num_partitions,
    materialize_and_clean_up,
    unwrap_row,
)
from forkprint.llm.parcels import MAX_FAN_OUT, PACKED_RECORDS_SCHEMA, Buckets
from forkprint.llm.spans import total_length, with_spans

WINDOW_WORDS = 20
BLOCK_BYTES = 8 << 20

_KEY_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_HASH_BASE = 0xD1342543DE82EF95
_WINDOW_DTYPE = np.dtype([("hash", "u8"), ("doc_id", "i8"), ("start", "u4")])
_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "u4"), ("stop", "u4")])


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the removed word ``spans`` and ``kept_text`` to every row.

    The remaining text preserves its whitespace, so a document without repeats is unchanged. A null text has no words
    and stays null. Duplicate rows count as one document and get the same result. A row whose ``doc_id`` is null or
    shared with a different text cannot be ordered, so it is left unchanged and does not affect other rows.
    """
    remove_spans_udf = nondeterministic_arrow_udf(
        _remove_word_spans, "n_words bigint, kept_text string"
    )
    docs_with_spans = with_spans(docs, find_repeated_word_spans(docs, window))
    return unwrap_row(
        docs_with_spans.withColumn(
            "cut", remove_spans_udf(null_to_empty("row.text"), "spans")
        ),
        n_words=col("cut.n_words"),
        n_removed=total_length("spans"),
        spans=col("spans"),
        kept_text=when(col("row.text").isNotNull(), col("cut.kept_text")),
    )


def find_repeated_word_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id`` and the maximal word ``spans`` covered by windows that also occur earlier in the corpus.

    Occurrences are ordered by document id, then by start position. ``block_bytes`` is the amount of text whose windows
    a task holds in memory at a time, and ``max_fan_out`` controls how many packed rows it splits them into.
    Neither affects the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def build_spans() -> DataFrame:
        texts, n_bytes = get_texts_with_unique_ids(docs)
        buckets = Buckets(
            compute_num_partitions(docs.sparkSession, n_bytes, block_bytes), max_fan_out
        )
        windows = texts.mapInArrow(
            partial(_hash_blocks, window, buckets, block_bytes), PACKED_RECORDS_SCHEMA
        )
        repeats = buckets.deliver(
            windows,
            partial(_find_repeats_in_bucket, window, buckets),
            PACKED_RECORDS_SCHEMA,
        )
        return buckets.deliver(
            repeats, _merge_per_document, f"doc_id bigint, spans {SPANS_SCHEMA}"
        )

    return materialize_and_clean_up(docs.sparkSession, build_spans)


def _hash_blocks(
    window: int, buckets: Buckets, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_hash = RollingHash(window, _KEY_HASH_BASE)
    bucket_hash = RollingHash(window, _BUCKET_HASH_BASE)

    def hash_windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = buffers.flatten_bytes(rows["text"])
        starts, stops, word_offsets = buffers.find_word_bounds(data, bounds)
        word_hashes = buffers.hash_words(data, starts, stops)
        counts = np.maximum(np.diff(word_offsets) - window + 1, 0)
        window_starts = buffers.concat_ranges(word_offsets[:-1], counts)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), counts)
        records = parcels.build_records(
            _WINDOW_DTYPE,
            key_hash(word_hashes)[window_starts],
            doc_ids,
            buffers.concat_ranges(0, counts),
        )
        return records, buckets.of(bucket_hash(word_hashes)[window_starts])

    for batch in batches:
        for block in (
            batch[part] for part in buffers.iter_text_slices(batch["text"], block_bytes)
        ):
            parts = (
                hash_windows(block[part])
                for part in buffers.iter_text_slices(block["text"])
            )
            windows, bucket_ids = map(np.concatenate, zip(*parts))
            is_repeat = _is_repeat(windows)
            local_spans = _windows_to_spans(windows[is_repeat], window)
            yield buckets.pack(windows[~is_repeat], bucket_ids[~is_repeat])
            yield buckets.pack(local_spans, buckets.of(local_spans["doc_id"]))


def _find_repeats_in_bucket(
    window: int, buckets: Buckets, received: pa.Table
) -> pa.Table:
    windows = parcels.unpack(received, _WINDOW_DTYPE)
    spans = np.concatenate(
        [
            parcels.unpack(received, _SPAN_DTYPE),
            _windows_to_spans(windows[_is_repeat(windows)], window),
        ]
    )
    return pa.table(buckets.pack(spans, buckets.of(spans["doc_id"])))


def _merge_per_document(received: pa.Table) -> pa.Table:
    spans = parcels.unpack(received, _SPAN_DTYPE)
    span_doc_ids, starts, stops = buffers.merge_spans(
        spans["doc_id"], spans["start"], spans["stop"]
    )
    doc_ids, counts = np.unique(span_doc_ids, return_counts=True)
    return pa.table(
        {"doc_id": doc_ids, "spans": buffers.build_span_lists(counts, starts, stops)}
    )


def _is_repeat(windows: np.ndarray) -> np.ndarray:
    """Flag all but the earliest window for each hash. Only windows with duplicate hashes are fully sorted."""
    hashes = windows["hash"].copy()
    order = np.argsort(hashes)
    dup_indices = order[buffers.mark_duplicate_runs(mark_run_starts(hashes[order]))]
    dup_indices = dup_indices[
        np.lexsort(
            (
                windows["start"][dup_indices],
                windows["doc_id"][dup_indices],
                hashes[dup_indices],
            )
        )
    ]
    is_repeat = np.zeros(len(windows), bool)
    is_repeat[dup_indices] = ~mark_run_starts(hashes[dup_indices])
    return is_repeat


def _windows_to_spans(windows: np.ndarray, window: int) -> np.ndarray:
    merged = buffers.merge_spans(
        windows["doc_id"], windows["start"], windows["start"] + window
    )
    return parcels.build_records(_SPAN_DTYPE, *merged)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for part in buffers.iter_text_slices(texts):
        data, bounds = buffers.flatten_bytes(texts[part])
        word_starts, word_stops, word_offsets = buffers.find_word_bounds(data, bounds)
        rows, starts, stops = buffers.flatten_spans(spans[part])
        span_starts = word_offsets[rows] + starts
        span_stops = word_offsets[rows] + stops
        # Also remove each span's trailing whitespace, or its leading whitespace if the span ends the text.
        is_tail = span_stops == word_offsets[rows + 1]
        byte_starts = np.where(
            is_tail,
            np.where(starts > 0, word_stops[span_starts - 1], bounds[rows]),
            word_starts[span_starts],
        )
        byte_stops = np.where(
            is_tail, bounds[rows + 1], word_starts[span_stops - is_tail]
        )
        kept_text = buffers.remove_byte_spans(
            data, bounds, rows, byte_starts, byte_stops
        ).cast(pa.string())
        results.append(
            pa.StructArray.from_arrays(
                [np.diff(word_offsets), kept_text], ["n_words", "kept_text"]
            )
        )
    return pa.concat_arrays(results)
