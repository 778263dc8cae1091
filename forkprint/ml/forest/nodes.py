"""NumPy routines that the random forest's Spark tasks run on their partition of the rows.

Trees are flat node arrays. A split tests whether the bin of one column lies in ``low..high``, which
covers both numeric thresholds and single categories of a one-hot feature. Rows that fail the test go to
the node at index ``outside`` and the others to the next one; a leaf has an empty range and points to itself.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa

_CONDITION_FIELDS = [("column", "i4"), ("low", "i2"), ("high", "i2")]
STORED_NODE_DTYPE = np.dtype(
    [
        *_CONDITION_FIELDS,
        ("outside", "i4"),
        ("value", "f4"),
        ("depth", "i4"),
        ("parent_weight", "f4"),
    ]
)
NODE_DTYPE = np.dtype(
    [
        *STORED_NODE_DTYPE.descr,
        ("weight", "f4"),
        ("slot", "i4"),
        ("gain", "f8"),
        ("lot", "u8"),
    ]
)
# A node's split condition, with the weight and weighted target sum of the rows outside and inside its range.
SPLIT_DTYPE = np.dtype(
    [
        *_CONDITION_FIELDS,
        ("node", "i4"),
        ("slot", "i4"),
        ("gain", "f8"),
        ("weight", "f8", 2),
        ("total", "f8", 2),
    ]
)

_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
    (np.arange(2**12) + 0.5) / 2**12,
).astype("f8")

PACKED_RECORDS_SCHEMA = "part bigint, content binary"

# Batch sizes for rows and dense histograms, chosen so that the arrays stay in the CPU cache.
_CHUNK_ROWS = 8192
_CHUNK_HISTOGRAMS = 64
_SORTED_ROWS = 4096
# Minimum row count at which it pays to track a node individually and reuse its histogram for its children.
_DENSE_ROWS = 512
# Sorting one row costs about as much as scanning this many cells of a dense histogram.
_CELLS_PER_SORTED_ROW = 32


def chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the rows in chunks that fit in the CPU cache."""
    return (
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    )


def split_rows(
    rows: np.ndarray, column: np.ndarray, low: int, high: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split row indices into those whose bin in ``column`` is outside ``low..high`` and those inside it."""
    row_bins = column.take(rows)
    inside = (row_bins >= low) & (row_bins <= high)
    return rows.compress(~inside), rows.compress(inside)


def histogram_increments(weights: np.ndarray | int, targets: np.ndarray) -> np.ndarray:
    """Return each row's histogram increment: its weight (real part) and weighted target (imaginary part)."""
    increments = np.empty(len(targets), complex)
    increments.real = weights
    np.multiply(increments.real, targets, out=increments.imag)
    return increments


def update_histogram(
    sums: np.ndarray, cells: np.ndarray, increments: np.ndarray
) -> None:
    """Add rows to a dense histogram in place. Complex increments let one pass sum both weights and targets."""
    for column_cells in cells:
        np.add.at(sums, column_cells, increments)


def pack_records(partition_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records by target partition, so that the shuffle moves a few large binary values instead of single rows.

    Bytes are grouped by their offset within the record, which compresses far better than whole records.
    """
    order = np.argsort(partition_ids, kind="stable")
    starts = run_starts(partition_ids[order])
    record_bytes = np.asarray(records).view("u1").reshape(-1, records.itemsize)
    payloads = [
        chunk.T.tobytes()
        for chunk in np.split(record_bytes.take(order, axis=0), starts)[1:]
    ]
    return pa.record_batch(
        {
            "part": partition_ids[order[starts]],
            "content": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialise records packed by :func:`pack_records`."""
    byte_planes = [
        np.frombuffer(payload, "u1").reshape(dtype.itemsize, -1)
        for payload in packed["content"].to_pylist()
    ]
    return (
        np.hstack(byte_planes).T.ravel().view(dtype)
        if byte_planes
        else np.empty(0, dtype)
    )


def decode_records(payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a binary column into an array of ``dtype`` records."""
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)


def _partial_splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply :func:`splitmix64` without the final xorshift, which does not affect the top 31 bits."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> shift
        state *= np.uint64(multiplier)
    return state


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Hash with SplitMix64, so that randomness depends on the row or node, not on the task that processes it."""
    state = _partial_splitmix64(state)
    return state ^ (state >> 31)


def bootstrap_counts(row_seeds: np.ndarray, tree_seed: np.uint64) -> np.ndarray:
    """Return how many times a tree samples each row. A Poisson(1) bootstrap needs no global row count."""
    return _POISSON_QUANTILES.take(
        (_partial_splitmix64(row_seeds ^ tree_seed) >> 52).view("i8")
    )


def _concat_records(records: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays of the same dtype. Copying raw bytes is faster than copying field by field."""
    return np.concatenate(
        [np.ascontiguousarray(array).view("u1") for array in records]
    ).view(records[0].dtype)


def leaves(first: int, count: int) -> np.ndarray:
    """Create ``count`` leaves with node indices starting at ``first``."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["low"], nodes["outside"] = 1, np.arange(first, first + count)
    return nodes


def step(nodes: np.ndarray, bins: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Move each row one level down from its current node in ``node_ids``."""
    node = nodes.take(node_ids)
    row_bins = bins.ravel().take(
        np.arange(0, bins.size, bins.shape[1]) + node["column"]
    )
    return node["outside"] + ((row_bins >= node["low"]) & (row_bins <= node["high"]))


def traverse_tree(
    nodes: np.ndarray, bins: np.ndarray, root: int | np.ndarray
) -> list[np.ndarray]:
    """Return each row's node index at every depth, from ``root`` until all rows have reached a leaf."""
    path = [np.full(len(bins), root)]
    while not np.array_equal(path[-1], next_node_ids := step(nodes, bins, path[-1])):
        path.append(next_node_ids)
    return path


def apply_splits(nodes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Apply the splits, appending two leaves for each."""
    parents = splits["node"]
    children = leaves(len(nodes), 2 * len(splits))
    children["weight"] = splits["weight"].ravel()
    children["value"] = (splits["total"] / splits["weight"]).ravel()
    children["parent_weight"] = nodes["weight"][parents].repeat(2)
    children["depth"] = nodes["depth"][parents].repeat(2) + 1
    children["lot"] = splitmix64(
        nodes["lot"][parents, None] + np.arange(2, dtype="u8")
    ).ravel()
    updated_nodes = _concat_records([nodes, children])
    updated_nodes["outside"][parents] = children["outside"][::2]
    for field in ("column", "low", "high", "slot", "gain"):
        updated_nodes[field][parents] = splits[field]
    return updated_nodes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def _is_group_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the values that are the maximum within their run of equal ``groups``."""
    starts = run_starts(groups)
    return values == np.maximum.reduceat(values, starts).repeat(
        np.diff(starts, append=len(values))
    )


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys with their summed weights and totals. Dense keys use bincount, others a sort."""
    min_key = keys.min()
    keys = keys - min_key
    if keys.max() < 4 * len(keys):
        weights, totals = np.bincount(keys, weights), np.bincount(keys, totals)
        nonempty = np.flatnonzero(weights > 0)
        return nonempty + min_key, weights[nonempty], totals[nonempty]
    # Sorting keys with their position in the low bits is several times faster than an argsort.
    index_bits = len(keys).bit_length()
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    order = packed & ((1 << index_bits) - 1)
    keys = packed >> index_bits
    ends = np.append(run_starts(keys)[1:], len(keys)) - 1
    weights, totals = (
        np.diff(values[order].cumsum()[ends], prepend=0) for values in (weights, totals)
    )
    return keys[ends] + min_key, weights, totals


@dataclass(frozen=True)
class Splitter:
    """Chooses splits by reduction of squared error.

    The bins of all columns are numbered consecutively as histogram cells. ``first_cell`` holds each column's
    offset, and ``column_of`` and ``slot_of`` map a cell to its column and slot (encoded feature index). The
    first ``n_ordered`` columns are numeric. A node's seed (its ``lot`` field) permutes the slots: the node
    considers the first ``n_tried``, and falls back to later ones only if none of those can split it.
    """

    first_cell: np.ndarray
    column_of: np.ndarray
    slot_of: np.ndarray
    n_ordered: int
    max_depth: int
    min_leaf: int
    min_split: int
    n_tried: int | None = None

    @classmethod
    def for_columns(
        cls,
        bin_counts: Sequence[int],
        n_ordered: int,
        max_depth: int | None,
        min_leaf: int,
        min_split: int = 2,
    ) -> "Splitter":
        """Create a splitter that considers every slot, given the number of bins in each column."""
        first_cell = np.cumsum(bin_counts) - bin_counts
        column_of = np.arange(len(bin_counts)).repeat(bin_counts)
        # A numeric column has one slot; a categorical column has one per code except 0, which marks unseen values.
        is_slot_start = (column_of < n_ordered) == (
            np.arange(len(column_of)) == first_cell[column_of]
        )
        depth_limit = np.iinfo("i4").max if max_depth is None else max_depth
        return cls(
            first_cell,
            column_of,
            is_slot_start.cumsum() - 1,
            n_ordered,
            depth_limit,
            min_leaf,
            min_split,
        )

    def drawing(self, max_features: float | str) -> "Splitter":
        """Return a splitter that subsamples slots per node. ``max_features`` is a fraction, ``sqrt`` or ``log2``."""
        n_slots = self.slot_of[-1] + 1
        n_tried = (
            {"sqrt": math.sqrt, "log2": math.log2}[max_features](n_slots)
            if isinstance(max_features, str)
            else max_features * n_slots
        )
        return self if n_tried >= n_slots else replace(self, n_tried=int(n_tried))

    def _turns(
        self, nodes: np.ndarray, slots: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Rank the slots within each run of equal ``nodes``: 0 for the initial sample, then 1, 2, ... for fallbacks."""
        starts = run_starts(nodes)
        hashes = splitmix64(
            seeds[nodes[starts], None]
            ^ splitmix64(np.arange(self.slot_of[-1] + 1, dtype="u8"))
        )
        ranks = hashes.argsort(axis=1)[
            np.arange(len(starts)).repeat(np.diff(starts, append=len(nodes))), slots
        ]
        return (ranks + 1 - self.n_tried).clip(0)

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are within the depth limit and have enough weight to be split."""
        return (nodes["depth"] < self.max_depth) & (
            nodes["weight"] >= max(self.min_split, 2 * self.min_leaf)
        )

    def histogram(
        self, first: np.ndarray, bins: np.ndarray, increments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a cumulative histogram by sorting rows grouped by node; ``first`` is each row's group offset.

        For each column, return the sorted row keys, with the bin in the low bytes, and the cumulative ``increments``.
        """
        positions = np.arange(len(first)) - first
        position_bits = int(positions.max()).bit_length()
        row_keys = first << (8 * bins.itemsize + position_bits) | positions
        keys = bins.T.astype("i4" if row_keys[-1] < 2**31 else "i8", order="C")
        keys <<= position_bits
        keys |= row_keys.astype(keys.dtype)
        keys.sort()
        return keys >> position_bits, increments.take(
            first + (keys & ((1 << position_bits) - 1))
        ).cumsum(axis=1)

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Convert bins to histogram cell indices, with shape (columns, rows)."""
        cells = bins.T.astype(np.intp, order="C")
        cells += self.first_cell[:, None]
        return cells

    def filled(self, node_ids: Sequence[int], sums: np.ndarray) -> tuple:
        """Convert dense histograms, one row of ``sums`` per node, to :func:`sum_by_key` output by node and cell."""
        nonempty = np.flatnonzero(sums.real > 0)
        key_offsets = (np.asarray(node_ids, "i8") - np.arange(len(node_ids))) * len(
            self.column_of
        )
        cell_sums = sums.take(nonempty)
        return (
            nonempty + key_offsets.take(nonempty // len(self.column_of)),
            cell_sums.real.copy(),
            cell_sums.imag.copy(),
        )

    def best_splits(
        self,
        keys: np.ndarray,
        weights: np.ndarray,
        totals: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Find each node's best split in a fully aggregated histogram, omitting nodes with no positive gain."""
        node, cell = np.divmod(keys, len(self.column_of))
        node_ids, node_pos = np.unique(node, return_inverse=True)
        sums = np.zeros((len(node_ids), len(self.column_of)), complex)
        sums[node_pos, cell] = weights + 1j * totals
        return self.full_splits(node_ids, sums, seeds)

    def full_splits(
        self, node_ids: np.ndarray, sums: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`best_splits` for ``node_ids`` from their dense histograms ``sums``. No node may be empty."""
        n_cells = len(self.column_of)
        n_columns = len(self.first_cell)
        nonempty = np.flatnonzero(sums.real > 0)
        starts = np.searchsorted(
            nonempty,
            (np.arange(0, sums.size, n_cells)[:, None] + self.first_cell).ravel(),
        )
        lengths = np.diff(starts, append=len(nonempty))
        node_sums = sums[:, self.first_cell[-1] :].sum(axis=1).repeat(n_columns)
        # Every column covers all of a node's rows, so subtracting the node's sum resets the cumulative sum.
        inside = sums.take(nonempty)
        inside[starts[1:]] -= node_sums[:-1]
        inside = inside.cumsum()
        is_categorical = (np.arange(len(starts)) % n_columns >= self.n_ordered).repeat(
            lengths
        )
        categorical_indices = np.flatnonzero(is_categorical)
        inside[categorical_indices] = sums.take(nonempty.take(categorical_indices))
        outside = node_sums.repeat(lengths)
        outside -= inside

        n_in = inside.real.copy()
        n_out = outside.real.copy()
        valid = np.minimum(n_in, n_out) >= self.min_leaf
        centred_sum = inside.imag * n_out - outside.imag * n_in
        gain = (
            centred_sum
            * centred_sum
            * valid
            / np.maximum(n_in * n_out * (n_in + n_out), 1)
        )
        # Only the best thresholds of each numeric column need to be considered.
        candidates = np.flatnonzero(
            valid
            & (
                is_categorical
                | (gain == np.maximum.reduceat(gain, starts).repeat(lengths))
            )
        )
        node_pos, cell = np.divmod(nonempty.take(candidates), n_cells)
        selected = self._winners(node_ids[node_pos], cell, gain.take(candidates), seeds)
        best = candidates[selected]

        gaps = nonempty.take(best + 1, mode="clip") - nonempty[best]
        splits = self._splits_at(
            node_ids[node_pos[selected]], cell[selected], gaps, gain[best]
        )
        child_sums = np.column_stack([outside[best], inside[best]])
        splits["weight"], splits["total"] = child_sums.real, child_sums.imag
        return splits

    def counted_splits(
        self,
        node_ids: np.ndarray,
        bins: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Compute :meth:`best_splits` for a few nodes in one histogram pass over rows grouped by ``node_ids``."""
        starts = run_starts(node_ids)
        sums = np.zeros((len(starts), len(self.column_of)), complex)
        cells = self.cells(bins)
        cells += np.arange(0, sums.size, sums.shape[1]).repeat(
            np.diff(starts, append=len(node_ids))
        )
        update_histogram(sums.ravel(), cells, histogram_increments(weights, targets))
        return self.full_splits(node_ids[starts], sums, seeds)

    def sorted_splits(
        self,
        node_ids: np.ndarray,
        bins: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Compute :meth:`best_splits` for small nodes by sorting their rows, which must be grouped by ``node_ids``.

        Targets are centred on their node's mean and scaled by its weight, so they remain integers. Their cumulative
        sum returns to zero after each node and, together with the weights, is enough to compute the gain.
        """
        starts = run_starts(node_ids)
        lengths = np.diff(starts, append=len(node_ids))
        offsets = starts.repeat(lengths)
        weight, total = (
            np.add.reduceat(values, starts).repeat(lengths)
            for values in (weights, weights * targets)
        )
        keys, cumulative = self.histogram(
            offsets, bins, weights * (1 + 1j * (targets * weight - total))
        )
        valid = np.ones(keys.shape, bool)
        np.not_equal(keys[:, 1:], keys[:, :-1], out=valid[:, :-1])
        n_in = cumulative.real - (weights.cumsum() - weights).take(offsets)
        centred_sum = cumulative.imag
        for column in range(self.n_ordered, len(keys)):
            ends = np.flatnonzero(valid[column])
            category_sums = cumulative[column].take(ends)
            category_sums[1:] -= category_sums[:-1]
            n_in[column, ends], centred_sum[column, ends] = (
                category_sums.real,
                category_sums.imag,
            )
        weight_product = n_in * (weight - n_in)
        valid &= weight_product >= self.min_leaf * np.maximum(
            weight - self.min_leaf, self.min_leaf
        )
        gain = (
            centred_sum * centred_sum * valid / np.maximum(weight_product * weight, 1)
        )
        # Only the best thresholds of each numeric column need to be considered.
        numeric_gain = gain[: self.n_ordered]
        valid[: self.n_ordered] &= numeric_gain == np.maximum.reduceat(
            numeric_gain, starts, 1
        ).repeat(lengths, 1)

        candidates = np.flatnonzero(valid)
        candidates = candidates[
            np.argsort(offsets.take(candidates, mode="wrap"), kind="stable")
        ]
        cell = self.first_cell[candidates // len(node_ids)] + keys.take(
            candidates
        ).astype(bins.dtype)
        selected = self._winners(
            node_ids.take(candidates, mode="wrap"), cell, gain.take(candidates), seeds
        )
        best = candidates[selected]
        row = best % len(node_ids)
        weight_in = n_in.take(best)

        gaps = keys.take(best + 1, mode="clip") - keys.take(best)
        splits = self._splits_at(node_ids[row], cell[selected], gaps, gain.take(best))
        total_in = (
            centred_sum[best // len(node_ids), row] + total[row] * weight_in
        ) / weight[row]
        splits["weight"] = np.column_stack([weight[row] - weight_in, weight_in])
        splits["total"] = np.column_stack([total[row] - total_in, total_in])
        return splits

    def _winners(
        self, node: np.ndarray, cell: np.ndarray, gain: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Select each node's first best sampled candidate with positive gain. Input is sorted by node and cell."""
        if self.n_tried is not None:
            gain = gain * _is_group_max(
                -self._turns(node, self.slot_of[cell], seeds), node
            )
        tied = np.flatnonzero(_is_group_max(gain, node) & (gain > 0))
        return tied[run_starts(node[tied])]

    def _splits_at(
        self, node: np.ndarray, cell: np.ndarray, gap: np.ndarray, gain: np.ndarray
    ) -> np.ndarray:
        """Build split records. A threshold lies halfway across the ``gap`` to the node's next non-empty cell."""
        splits = np.zeros(len(node), SPLIT_DTYPE)
        column = self.column_of[cell]
        split_bin = cell - self.first_cell[column]
        is_numeric = column < self.n_ordered
        splits["node"], splits["column"], splits["slot"], splits["gain"] = (
            node,
            column,
            self.slot_of[cell],
            gain,
        )
        splits["low"] = np.where(is_numeric, 0, split_bin)
        splits["high"] = np.where(is_numeric, split_bin + gap // 2, split_bin)
        return splits

    def finish(
        self,
        nodes: np.ndarray,
        node_ids: np.ndarray,
        bins: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
    ):
        """Grow the leaves ``nodes`` into full subtrees level by level, given all their rows and each row's node."""
        nodes, small_leaves = self._split_dense(
            nodes, node_ids, bins, histogram_increments(weights, targets)
        )
        if not small_leaves:
            return nodes
        active_rows = np.concatenate(list(small_leaves.values()))
        node_ids = np.repeat(
            list(small_leaves), [len(rows) for rows in small_leaves.values()]
        )
        while len(node_ids):
            bins = bins.take(active_rows, axis=0)
            weights = weights.take(active_rows)
            targets = targets.take(active_rows)
            first_child = len(nodes)
            splits = _concat_records(
                list(
                    self._split_small((node_ids, bins, weights, targets), nodes["lot"])
                )
            )
            nodes = apply_splits(nodes, splits.take(splits["node"].argsort()))
            splittable = np.append(
                np.zeros(first_child, bool), self.may_split(nodes[first_child:])
            )
            if not splittable.any():
                break
            node_ids = step(nodes, bins, node_ids)
            # Ordering all first children before all second children makes each node's rows contiguous again.
            is_active = splittable.take(node_ids)
            is_second = (node_ids - first_child) & 1 == 1
            active_rows = np.append(
                np.flatnonzero(is_active & ~is_second),
                np.flatnonzero(is_active & is_second),
            )
            node_ids = node_ids.take(active_rows)
        return nodes

    def _split_small(
        self, rows: tuple[np.ndarray, ...], seeds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the splits of small nodes in batches. Nodes with very few ``rows`` use sorting, the rest histograms."""
        lengths = np.diff(run_starts(rows[0]), append=len(rows[0]))
        should_sort = (lengths * _CELLS_PER_SORTED_ROW < len(self.column_of)).repeat(
            lengths
        )
        for use_sort, find_splits in (
            (True, self.sorted_splits),
            (False, self.counted_splits),
        ):
            row_indices = np.flatnonzero(should_sort == use_sort)
            starts = run_starts(rows[0].take(row_indices))
            batch_starts = (
                starts[run_starts(starts // _SORTED_ROWS)]
                if use_sort
                else starts[::_CHUNK_HISTOGRAMS]
            )
            for batch in np.split(row_indices, batch_starts)[1:]:
                yield find_splits(
                    *(values.take(batch, axis=0) for values in rows), seeds
                )

    def _split_dense(
        self,
        nodes: np.ndarray,
        node_ids: np.ndarray,
        bins: np.ndarray,
        increments: np.ndarray,
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Split all large nodes; return the updated nodes and the row indices of each small leaf that may still split.

        Only the smaller child's histogram is built from rows; its sibling's is derived by subtraction from the parent's.
        """
        columns, small_leaves = np.ascontiguousarray(bins.T), {}
        # Rows are gathered faster when their length is a power of two.
        padded = np.zeros((len(bins), 1 << (len(columns) - 1).bit_length()), bins.dtype)
        padded[:, : len(columns)] = bins

        def build_histogram(rows: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(self.column_of), complex)
            for chunk in chunks(rows):
                update_histogram(
                    sums,
                    self.cells(padded.take(chunk, axis=0)[:, : len(columns)]),
                    increments.take(chunk),
                )
            return sums

        order, level = np.argsort(node_ids, kind="stable"), {}
        for rows in np.split(order, run_starts(node_ids[order]))[1:]:
            level[int(node_ids[rows[0]])] = rows, (
                build_histogram(rows) if len(rows) >= _DENSE_ROWS else None
            )
        while True:
            small_leaves |= {
                node: rows
                for node, (rows, _) in level.items()
                if len(rows) < _DENSE_ROWS
            }
            level = {
                node: state for node, state in level.items() if node not in small_leaves
            }
            if not level:
                return nodes, small_leaves
            splits = [
                self.full_splits(
                    np.array(batch),
                    np.array([level[node][1] for node in batch]),
                    nodes["lot"],
                )
                for batch in batched(level, _CHUNK_HISTOGRAMS)
            ]
            splits = _concat_records(splits)
            first_child = len(nodes)
            nodes, parents, level = apply_splits(nodes, splits), level, {}
            splittable = self.may_split(nodes)
            for index, (node, column, low, high) in enumerate(
                splits[["node", "column", "low", "high"]].tolist()
            ):
                outside = first_child + 2 * index
                if splittable[outside] or splittable[outside + 1]:
                    rows, sums = parents.pop(node)
                    rows_by_child = split_rows(rows, columns[column], low, high)
                    smaller_rows = min(rows_by_child, key=len)
                    smaller_sums = build_histogram(smaller_rows)
                    for child, child_rows in enumerate(rows_by_child, outside):
                        if splittable[child]:
                            level[child] = child_rows, (
                                smaller_sums
                                if child_rows is smaller_rows
                                else sums - smaller_sums
                            )
