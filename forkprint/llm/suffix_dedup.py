"""Remove every long byte string that occurs more than once in the corpus, by comparing adjacent suffix array entries.

A suffix array of the whole corpus would not fit in one task, so suffixes are sharded by content:

1. A suffix's *anchor* is its minimizer: the smallest hash among the shorter substrings of its first ``length`` bytes.
   Suffixes that share those bytes have the same anchor. Consecutive suffixes usually do too, forming a *segment*.
2. A segment whose anchor occurs only once contains no repeat. The other segments are extracted with the bytes they
   need, and identical segments are counted and deduplicated.
3. Segments with the same anchor go to the same shard, whose suffixes are sorted blockwise with a difference cover.
4. A skewed anchor, with more data than a shard should hold, is split by repeating these steps with longer anchors.

Hashes are only used to route suffixes. Every removal is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    first,
    lit,
    pmod,
    struct,
)

from forkprint.llm import buffers
from forkprint.llm.buffers import SPANS_SCHEMA, RollingHash
from forkprint.llm.frames import (
    group_by_bucket,
    get_texts_with_unique_ids,
    null_to_empty,
    compute_num_partitions,
    stage,
    materialize_and_clean_up,
    unwrap_row,
)
from forkprint.llm.spans import total_length, with_spans
from forkprint.llm.suffix_sort import BlockwiseSuffixArray, substring_view

MIN_REPEAT_BYTES = 200
SHARD_BYTES = 4 << 20
SUFFIXES_PER_BUCKET = 1 << 14

_ANCHOR_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 8 << 20
_SCAN_BYTES = 1 << 16
_RUNS_SCHEMA = "doc_id bigint, start bigint, stop bigint"


def remove_repeated_bytes(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the removed UTF-8 byte ``spans`` and ``kept_bytes`` to every row.

    All occurrences are removed, including the first. A span boundary can fall inside a character, so the output is
    binary. A null text is treated as empty. Duplicate rows count as one document and get the same result. A row whose
    ``doc_id`` is null or shared with a different text is left unchanged and does not affect other rows.
    """
    data = null_to_empty("row.text").cast("binary")
    return unwrap_row(
        with_spans(docs, find_repeated_byte_spans(docs, length, shard_bytes)),
        n_bytes=F.length(data).cast("long"),
        n_removed=total_length("spans"),
        spans=col("spans"),
        kept_bytes=arrow_udf(_remove_spans, "binary")(data, "spans"),
    )


def find_repeated_byte_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the maximal ``spans`` covered by substrings of ``length`` bytes that occur more than once.

    ``shard_bytes`` is the amount of text per suffix array. It does not affect the result.
    """
    if length < 1:
        raise ValueError("A repeat needs at least one byte.")

    def build_spans() -> DataFrame:
        texts, _ = get_texts_with_unique_ids(docs)
        binary_texts = texts.select(
            "doc_id", lit(0).cast("long"), col("text").cast("binary")
        )
        runs = _find_repeat_starts(
            binary_texts.toDF("doc_id", "offset", "data"),
            length,
            max(1, length // 3),
            shard_bytes,
        )
        covered_spans = collect_list(
            struct("start", (col("stop") + length - 1).alias("stop"))
        )
        spans_by_doc = runs.groupBy("doc_id").agg(covered_spans.alias("spans"))
        return spans_by_doc.withColumn(
            "spans", arrow_udf(_merge_span_lists, SPANS_SCHEMA)("spans")
        )

    return materialize_and_clean_up(docs.sparkSession, build_spans)


def _find_repeat_starts(
    texts: DataFrame, length: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Find runs of positions where a repeat starts. Each ``texts`` row holds the ``data`` at a document's ``offset``."""
    segments = _find_candidate_segments(texts, length, anchor_bytes)
    segment_struct = struct("start", "stop", "anchor")
    segments_by_text = segments.groupBy("doc_id", "offset").agg(
        collect_list(segment_struct).alias("cuts")
    )
    distinct_segments = stage(
        texts.join(segments_by_text, ["doc_id", "offset"])
        .mapInArrow(
            partial(_extract_segments, length),
            "anchor bigint, data binary, doc_id bigint, start bigint",
        )
        .groupBy("anchor", "data")
        .agg(
            count("*").alias("n_copies"),
            first("doc_id").alias("doc_id"),
            first("start").alias("start"),
        )
    )
    duplicate_segments = segments.join(
        distinct_segments.filter("n_copies = 1"), ["doc_id", "start"], "left_anti"
    )

    # An anchor as long as the repeat identifies a single string and cannot be split further.
    anchor_sizes = stage(
        distinct_segments.groupBy("anchor").agg(
            F.sum(F.length("data")).alias("n_bytes")
        )
    )
    skewed_anchors = stage(
        anchor_sizes.filter(
            (col("n_bytes") > shard_bytes // 4) & lit(anchor_bytes < length)
        )
    )
    n_shards = compute_num_partitions(
        texts.sparkSession,
        anchor_sizes.agg(F.sum("n_bytes")).first()[0] or 0,
        shard_bytes,
    )
    sharded = distinct_segments.join(skewed_anchors, "anchor", "left_anti").withColumn(
        "shard", pmod(F.hash("anchor"), n_shards)
    )
    shards = group_by_bucket(sharded.drop("anchor", "n_copies"), n_shards, "shard")
    runs = shards.applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, length), _RUNS_SCHEMA
    )
    runs = runs.union(duplicate_segments.select("doc_id", "start", "stop"))
    if skewed_anchors.isEmpty():
        return runs
    skewed_segments = distinct_segments.join(
        skewed_anchors, "anchor", "left_semi"
    ).select("doc_id", col("start").alias("offset"), "data")
    return runs.union(
        _find_repeat_starts(
            stage(skewed_segments),
            length,
            length - (length - anchor_bytes) // 6,
            shard_bytes,
        )
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Even a frequent anchor joins at most one row per block."""

    def build_candidates() -> DataFrame:
        schema = f"{_RUNS_SCHEMA}, offset bigint, anchor bigint, settled boolean"
        segments = stage(
            texts.mapInArrow(
                partial(_find_anchor_segments, length, anchor_bytes), schema
            )
        )
        repeated_anchors = (
            segments.groupBy("anchor").agg(count("*").alias("n")).filter("n > 1")
        )
        cross_block_matches = segments.filter("NOT settled").join(
            repeated_anchors, "anchor", "left_semi"
        )
        return (
            segments.filter("settled").unionByName(cross_block_matches).drop("settled")
        )

    return materialize_and_clean_up(texts.sparkSession, build_candidates)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_segments(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all segments, flagged as ``settled`` if their anchor already repeats within the same block of texts."""
    rolling_hash = RollingHash(anchor_bytes, _ANCHOR_HASH_BASE)
    minimizer_window = length - anchor_bytes + 1
    for batch in batches:
        for block in (
            batch[part]
            for part in buffers.iter_text_slices(batch["data"], _BLOCK_BYTES)
        ):
            if segment_batches := list(
                _scan_anchors(block, length, rolling_hash, minimizer_window)
            ):
                segments = pa.concat_batches(segment_batches)
                _, anchor_indices = np.unique(segments["anchor"], return_inverse=True)
                is_local_repeat = (
                    np.bincount(anchor_indices, segments["n_anchors"])[anchor_indices]
                    > 1
                )
                yield segments.drop_columns("n_anchors").append_column(
                    "settled", pa.array(is_local_repeat)
                )


def _scan_anchors(
    texts: pa.RecordBatch, length: int, rolling_hash: RollingHash, minimizer_window: int
) -> Iterator[pa.RecordBatch]:
    """Yield all segments with ``n_anchors``, the anchor's count within the segment, which can exceed 1 in periodic text."""
    data, bounds = buffers.flatten_bytes(texts["data"])
    doc_ids = texts["doc_id"].to_numpy()
    offsets = texts["offset"].to_numpy()
    split_points = np.union1d(bounds, bounds - length + 1)
    for scan_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = rolling_hash(
            data[scan_start : scan_start + _SCAN_BYTES + length - 1]
        ).view(np.int64)
        anchors = _sliding_minimum(hashes, minimizer_window)
        is_start = buffers.mark_run_starts(anchors)
        is_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [scan_start, scan_start + len(anchors)]
                    )
                )
            ]
            - scan_start
        ] = True
        start_indices = np.flatnonzero(is_start)
        anchor_occurrences = np.flatnonzero(
            is_start | (hashes[minimizer_window - 1 :] == anchors)
        )
        rows = np.searchsorted(bounds, scan_start + start_indices, "right") - 1
        starts = scan_start + start_indices - bounds[rows] + offsets[rows]
        segments = {
            "doc_id": doc_ids[rows],
            "start": starts,
            "stop": starts + np.diff(start_indices, append=len(anchors)),
            "offset": offsets[rows],
            "anchor": anchors[start_indices],
            "n_anchors": np.diff(
                np.searchsorted(anchor_occurrences, start_indices),
                append=len(anchor_occurrences),
            ),
        }
        yield pa.record_batch(segments).filter(
            scan_start + start_indices + length <= bounds[rows + 1]
        )


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in (batch[part] for part in buffers.iter_text_slices(batch["data"])):
            data, bounds = buffers.flatten_bytes(texts["data"])
            rows, starts, stops = buffers.flatten_spans(texts["cuts"])
            base_offsets, content = (
                bounds[rows] - texts["offset"].to_numpy()[rows],
                data.tobytes(),
            )
            byte_ranges = zip(
                (base_offsets + starts).tolist(),
                (base_offsets + stops + length - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    "anchor": texts["cuts"].flatten().field("anchor"),
                    "data": pa.array(
                        [content[start:stop] for start, stop in byte_ranges],
                        pa.binary(),
                    ),
                    "doc_id": texts["doc_id"].take(rows),
                    "start": starts,
                }
            )


def _find_repeats_in_shard(segments: pa.Table, length: int) -> pa.Table:
    """Find runs of suffixes that share their first ``length`` bytes with a neighbour in the shard's suffix array."""
    data, bounds = buffers.flatten_bytes(segments["data"].combine_chunks())
    suffixes = buffers.concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
    prefixes = substring_view(data, length)
    is_repeat = np.zeros(len(data), bool)
    previous = suffixes[:0]
    for bucket in BlockwiseSuffixArray(data).buckets(suffixes, SUFFIXES_PER_BUCKET):
        bucket = np.concatenate([previous, bucket])
        is_repeat[
            bucket[
                buffers.mark_duplicate_runs(buffers.mark_run_starts(prefixes[bucket]))
            ]
        ] = True
        previous = bucket[-1:]

    run_bounds = np.union1d(np.flatnonzero(buffers.mark_run_starts(is_repeat)), bounds)
    starts = run_bounds[:-1][is_repeat[run_bounds[:-1]]]
    stops = run_bounds[1:][is_repeat[run_bounds[:-1]]]
    rows = np.searchsorted(bounds, starts, "right") - 1
    base_offsets = segments["start"].to_numpy()[rows] - bounds[rows]
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(rows),
            "start": base_offsets + starts,
            "stop": base_offsets + stops,
        }
    )


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    rows, starts, stops = buffers.merge_spans(*buffers.flatten_spans(spans))
    return buffers.build_span_lists(
        np.bincount(rows, minlength=len(spans)), starts, stops
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = buffers.flatten_bytes(texts)
    rows, starts, stops = buffers.flatten_spans(spans)
    return buffers.remove_byte_spans(
        data, bounds, rows, bounds[rows] + starts, bounds[rows] + stops
    )
