"""Array steps on the bytes of a batch of texts, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

# Texts are worked on in slices of this size, so that temporary arrays stay small.
SLICE_BYTES = 1 << 19


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``weights`` add up to at most ``limit``. A heavier item is a slice of its own."""
    before, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts with at most ``max_bytes`` each, or with one longer text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of ``data`` cut into values of these lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges with these starts and lengths, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def mark_duplicate_runs(heads: np.ndarray) -> np.ndarray:
    """Given the heads of runs, marks the members of the runs that are longer than one."""
    return ~(heads & np.roll(heads, -1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, with the constants of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_word_bounds(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start and stop byte of every word, and the number of words that precede each text bound."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edge = inside[1:] != inside[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(edge & inside[1:])
    return starts, np.flatnonzero(edge & inside[:-1]), np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    eights = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    n_reads = (stops - starts + 7) // 8
    unread = np.repeat(stops - starts, n_reads) - 8 * concat_ranges(0, n_reads)
    reads = eights[np.repeat(stops, n_reads) - unread] << (
        8 * np.maximum(8 - unread, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(mix64(reads) + unread.view(np.uint64)), lengths_to_offsets(n_reads)[:-1]
    )


class RollingHash:
    """Rabin-Karp hashes modulo 2**64 of all windows of ``width`` tokens, at a constant cost per window."""

    def __init__(self, width: int, odd_base: int):
        self._width, self._base = width, odd_base
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        n = len(tokens)
        if n > len(self._powers):
            self._powers = np.cumprod(np.full(n, self._base, np.uint64))
            self._inverses = np.cumprod(
                np.full(n, pow(self._base, -1, 1 << 64), np.uint64)
            )
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(tokens * self._inverses[:n], out=sums[1:])
        return (sums[self._width :] - sums[: -self._width]) * self._powers[
            self._width - 1 : n
        ]


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join each owner's spans that overlap or touch. The result is ordered by owner and start."""
    order = np.lexsort((starts, owners))
    owners = owners[order]
    starts = starts[order].astype(np.int64)
    stops = stops[order].astype(np.int64)
    # Lifting each owner above the one before lets a single running maximum serve them all.
    lift = np.cumsum(mark_run_starts(owners)) << 32
    reach = np.maximum.accumulate(stops + lift)
    opens = mark_run_starts(owners) | (starts + lift > np.roll(reach, 1))
    return owners[opens], starts[opens], (reach - lift)[np.roll(opens, -1)]


def build_span_lists(
    counts: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Lists of ``counts`` spans each."""
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), spans)


def flatten_spans(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, start and stop of every span in ``lists``."""
    spans = lists.flatten()
    return (
        pc.list_parent_indices(lists).to_numpy(),
        spans.field("start").to_numpy(),
        spans.field("stop").to_numpy(),
    )


def remove_byte_spans(
    data: np.ndarray,
    bounds: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.Array:
    """The texts in ``data`` without the given ordered, disjoint byte spans, each of which lies in its row's text."""
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [len(data)]])
    kept = data[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
    lengths = np.diff(bounds)
    np.subtract.at(lengths, rows, stops - starts)
    return to_binary_array(kept, lengths)
