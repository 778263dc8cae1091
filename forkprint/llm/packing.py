"""Packs tokenized documents into fixed-size sequences using the minimum bin slack heuristic for bin packing.

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram: at most
``capacity`` counts, regardless of corpus size. Spark then ranks the pieces within each length and joins each to its
slot in the plan. This packs the corpus globally without collecting all pieces into one task.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from forkprint.llm import buffers
from forkprint.llm.bpe import TextEncoder
from forkprint.llm.frames import (
    hint_hash_join,
    wrap_row,
    null_to_empty,
    stage,
    materialize_and_clean_up,
    unwrap_row,
)
from forkprint.llm.tokenizer_file import broadcast_tokenizer
from forkprint.operators.ordering import with_exclusive_prefix_sum

MAX_SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0

_ID_TYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eod_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds little-endian uint32 token ids. Only
    documents longer than ``capacity`` are split. Null or empty text yields just ``eod_id``. Every row counts as a
    document, including rows with a null or duplicate id.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_lists in encoder.in_slices(batch["text"]):
                yield _split_into_pieces(
                    doc_ids[: len(token_lists)], token_lists, capacity, eod_id
                )
                doc_ids = doc_ids[len(token_lists) :]

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are numbered from 0 and have no gaps.

    Pieces of equal ``length`` are assigned in ``doc_id`` and ``piece`` order; duplicate rows each get their own slot.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    staged = stage(wrap_row(pieces).withColumn("serial", monotonically_increasing_id()))
    piece_lengths = staged.select("serial", "row.doc_id", "row.piece", "row.length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"Every piece must hold 1 to {capacity} tokens.")
    plan = np.array(list(_slots(length_counts, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, plan.T))))

    def assign_slots() -> DataFrame:
        relative_rank = col("rank") - col("first_rank")
        return (
            with_exclusive_prefix_sum(
                piece_lengths, ["doc_id", "piece", "serial"], lit(1), "rank", ["length"]
            )
            .join(broadcast(slots), "length")
            .filter((relative_rank >= 0) & (col("rank") < col("stop_rank")))
            .select(
                "serial",
                (
                    col("first_sequence") + floor(relative_rank / col("per_sequence"))
                ).alias("sequence_id"),
                (
                    col("first_offset")
                    + relative_rank % col("per_sequence") * col("length")
                ).alias("offset"),
            )
        )

    packed = staged.join(
        hint_hash_join(materialize_and_clean_up(spark, assign_slots)), "serial"
    )
    return unwrap_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def generate_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length), each with the number of sequences that use it.

    A pattern combines the longest remaining piece with the subset that best fills the remaining capacity. It stays
    optimal while enough pieces remain, so it is applied to as many sequences as possible at once. Each pattern reduces
    some length's count to under half and under ``capacity``, so there are at most about ``capacity * log2(capacity)``.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        n_sequences = min(
            remaining[length] // n_pieces for length, n_pieces in pattern.items()
        )
        for length, n_pieces in pattern.items():
            remaining[length] -= n_pieces * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter:
    """Select the pieces with the largest total length up to ``target``, preferring earlier keys of ``length_counts``.

    Uses bitset dynamic programming: bit ``n`` of ``sums`` is set if a subset of the pieces seen so far sums to ``n``.
    """
    sums, mask, history = 1, (2 << target) - 1, []
    for length, n_pieces in length_counts.items():
        for _ in range(min(n_pieces, target // length)):
            if (next_sums := (sums | sums << length) & mask) == sums:
                break
            history.append((length, sums))
            sums = next_sums
        if sums >> target:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        if not prev_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_COLUMNS`` row per pattern and length: a range of piece ranks and the first piece's position."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in generate_packing_patterns(length_counts, capacity):
        offset = 0
        for length, n_pieces in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + n_pieces * n_sequences, n_pieces, sequence_id, offset
            next_rank[length] += n_pieces * n_sequences
            offset += n_pieces * length
        sequence_id += n_sequences


def _split_into_pieces(
    doc_ids: pa.Array, token_lists: pa.ListArray, capacity: int, eod_id: int
) -> pa.RecordBatch:
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(
        token_lists.flatten().to_numpy().astype(_ID_TYPE),
        offsets[1:] - offsets[0],
        eod_id,
    )
    n_tokens = np.diff(offsets) + 1
    n_pieces = (n_tokens + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(token_lists)), n_pieces)
    piece_indices = buffers.concat_ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": buffers.to_binary_array(token_ids, lengths * _ID_TYPE.itemsize),
        }
    )
