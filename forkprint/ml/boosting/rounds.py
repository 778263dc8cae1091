"""The boosting training loop. Each round runs one Spark pass per tree level over cached blocks of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate, batched, groupby, product
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    rint,
    xxhash64,
)

from forkprint.ml.binning import Binning, build_features_column
from forkprint.ml.boosting.forks import Fork, tree_to_splits, places
from forkprint.ml.boosting.model import BoostedModel
from forkprint.ml.boosting.sieve import Steps
from forkprint.ml.encoding import Encoding
from forkprint.ml.forest.nodes import (
    Splitter,
    histogram_increments,
    apply_splits,
    leaves,
)
from forkprint.ml.interface import TrainingSet
from forkprint.runtime import (
    materialize,
    scratch_scope,
    broadcast_arrays,
    run_concurrently,
)

MAX_LEVEL_CELLS = 1 << 22

# Residuals are quantized to this many fractional bits, relative to the target's standard deviation.
_TARGET_BITS = 20
_BATCHES_PER_BLOCK = 12
# Tasks are large because every pass incurs per-task overhead. Each task holds only one block at a time.
_LEAST_TASK_ROWS = 1_000_000
_MAX_ROWS_PER_TASK = 8_000_000
_TASKS_PER_SUM = 64
_ROUNDS_PER_CHECKPOINT = 25
# Consecutive Fibonacci numbers (Fibonacci hashing): any run of sequential IDs spreads evenly over the range.
_STRIDE, _CIRCLE = 514_229, 832_040


class BoosterSettings(Protocol):
    """The hyperparameters that determine a booster's trees for a given binning."""

    n_rounds: int
    max_depth: int
    learning_rate: float
    row_share: float
    feature_share: float
    seed: int


class _BinnedDataset(NamedTuple):
    """A training set as serialized record ``batches``. Residuals are in multiples of ``unit``, offset by ``start``."""

    batches: DataFrame
    encoding: Encoding
    binning: Binning
    start: float
    unit: float


# Passes exchange plain tuples: the package is pickled by value, so a class would be serialized again each time.
# Identifies one model: (training set index, booster index).
type _Fit = tuple[int, int]
# Rows of one training set: (column-major bin indices, row hashes, residuals per model).
type _Block = tuple[np.ndarray, np.ndarray, dict[_Fit, np.ndarray]]
# A histogram request: (splits leading to the requested nodes, node count, bins per column, tree seed, row fraction).
type _Request = tuple[Fork, int, list[int], int, float]


def is_sampled(row_hashes: np.ndarray, tree_seed: int, fraction: float) -> np.ndarray:
    """Return a tree's row sampling mask, mixing the 32-bit row hashes and tree seed with MurmurHash3."""
    hashes = row_hashes ^ np.uint32(tree_seed % 2**32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes ^= hashes >> shift
        hashes *= np.uint32(factor)
    return hashes <= np.uint32(math.ceil(fraction * 2**32) - 1)


class _TreeBuilder:
    """Builds one booster's tree for one round, retaining the histograms of the most recently split nodes."""

    def __init__(self, settings: BoosterSettings, round_idx: int, binning: Binning):
        self.settings, self.binning = settings, binning
        # The first tree fits the target itself, without shrinkage. Later trees fit the residuals.
        self.rate = settings.learning_rate if round_idx else 1.0
        splitter = Splitter.for_columns(
            binning.widths, len(binning.edges), settings.max_depth, 1
        )
        self.splitter = replace(
            splitter,
            n_tried=math.ceil(settings.feature_share * (splitter.slot_of[-1] + 1)),
        )
        self.nodes = leaves(0, 1)
        self.nodes["lot"] = np.random.default_rng(
            [settings.seed % 2**64, round_idx]
        ).integers(2**64, dtype="u8")
        self.lighter = np.arange(1)
        self.heavier = np.arange(0)
        self.parents = None

    def request(self) -> _Request:
        if len(self.lighter) * len(self.splitter.column_of) > MAX_LEVEL_CELLS:
            raise ValueError(
                "The histograms of one level are too large: lower max_depth or n_bins."
            )
        splits = tree_to_splits(self.nodes, self.lighter)
        tree_seed = int(self.nodes["lot"][0])
        return (
            splits,
            len(self.lighter),
            self.binning.widths,
            tree_seed,
            self.settings.row_share,
        )

    def split(self, sums: np.ndarray) -> None:
        """Grow one level from the smaller nodes' histograms. Sibling histograms are derived by subtraction."""
        if self.parents is None:
            root_total = sums[0, : self.binning.widths[0]].sum()
            self.nodes["weight"], self.nodes["value"] = (
                root_total.real,
                root_total.imag / max(root_total.real, 1),
            )
        else:
            sums = np.vstack([sums, self.parents - sums])
        node_ids = np.append(self.lighter, self.heavier)
        order = node_ids.argsort()
        order = order[self.splitter.may_split(self.nodes[node_ids[order]])]
        node_ids, sums, self.lighter = node_ids[order], sums[order], np.arange(0)
        if len(node_ids):
            splits = self.splitter.full_splits(node_ids, sums, self.nodes["lot"])
            self.nodes = apply_splits(self.nodes, splits)
            first_child = self.nodes["outside"][splits["node"]]
            larger_side = splits["weight"].argmax(axis=1)
            can_split = self.splitter.may_split(self.nodes[first_child + larger_side])
            self.lighter, self.heavier = (first_child + 1 - larger_side)[can_split], (
                first_child + larger_side
            )[can_split]
            self.parents = sums[np.searchsorted(node_ids, splits["node"][can_split])]

    def finished(self) -> np.ndarray:
        tree = self.nodes.copy()
        tree["value"] = np.rint(tree["value"] * self.rate)
        return tree


@scratch_scope()
def boost(
    sets: Sequence[TrainingSet], n_bins: int, boosters: Sequence[BoosterSettings]
) -> list[BoostedModel]:
    """Train one model per training set and booster, ordered by set. Models share passes but learn independently."""
    if not all(
        0 < rate <= 1
        for booster in boosters
        for rate in (booster.learning_rate, booster.row_share, booster.feature_share)
    ):
        raise ValueError(
            "learning_rate, row_share and feature_share must be above 0 and at most 1."
        )
    spark = sets[0].rows.sparkSession
    sources = run_concurrently(
        spark, *(partial(_bin_dataset, *training_set, n_bins) for training_set in sets)
    )
    trees = {
        model_key: []
        for model_key in product(range(len(sources)), range(len(boosters)))
    }
    blocks = _partition_blocks(sources, len(boosters))
    cached_rdds = []
    try:
        for round_idx in range(max(booster.n_rounds for booster in boosters)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            # Checkpoint periodically to truncate the lineage, which is serialized with every pass.
            if round_idx and round_idx % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            active_keys = product(
                range(len(sources)),
                (
                    i
                    for i, booster in enumerate(boosters)
                    if round_idx < booster.n_rounds
                ),
            )
            builders = {
                (source_idx, i): _TreeBuilder(
                    boosters[i], round_idx, sources[source_idx].binning
                )
                for source_idx, i in active_keys
            }
            _grow_trees(blocks, builders)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for model_key, builder in builders.items():
                trees[model_key].append(builder.finished())
            scorers = {
                key: Steps.of(trees[key][-1], builder.binning)
                for key, builder in builders.items()
            }
            blocks = blocks.map(
                partial(_update_residuals, broadcast_arrays(spark, scorers))
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    fitted = (
        (sources[source_idx], ensemble) for (source_idx, _), ensemble in trees.items()
    )
    return [
        BoostedModel(
            source.encoding, source.binning, ensemble, source.start, source.unit
        )
        for source, ensemble in fitted
    ]


def _record_dtype(binning: Binning) -> np.dtype:
    return np.dtype(
        [
            ("bins", binning.dtype, (len(binning.widths),)),
            ("lot", "u4"),
            ("residual", "f4"),
        ]
    )


def _bin_dataset(rows: DataFrame, encoding: Encoding, n_bins: int) -> _BinnedDataset:
    """Fit the binning for a training set and materialize its binned rows."""
    task = encoding.task
    scaling = encoding.scaling
    binning = Binning.fit(rows, encoding, n_bins)
    unit = 2.0 ** (math.frexp(scaling.deviations[task.target])[1] - _TARGET_BITS)
    base_score = float(round(scaling.means[task.target] / unit))
    residual = (rint(col(task.target) / unit) - base_score).alias("residual")
    examples = rows.select(
        build_features_column(encoding), residual, xxhash64(*task.key).alias("lot")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = (
                binning.bins(batch["features"]),
                np.array(batch["lot"]).astype("u4"),
                np.array(batch["residual"]),
            )
            yield pa.record_batch(
                {
                    "content": [
                        np.rec.fromarrays(fields, _record_dtype(binning)).tobytes()
                    ]
                }
            )

    return _BinnedDataset(
        materialize(examples.mapInArrow(serialize_batches, "content binary")),
        encoding,
        binning,
        base_score,
        unit,
    )


def _partition_blocks(sources: Sequence[_BinnedDataset], n_boosters: int) -> RDD:
    """Return the training sets as an RDD of blocks, evenly partitioned so that tasks fill the cores in whole waves.

    A task returns histograms for every set in its partition, so each partition should span few sets. The first halves
    of all sets are concatenated, followed by the second halves, and the result is divided into equal ranges.
    """
    dtypes = [_record_dtype(source.binning) for source in sources]
    sizes = [source.encoding.scaling.n_rows for source in sources]

    def deserialize_blocks(partition: Iterator[Row]) -> Iterator[_Block]:
        for source_idx, batches in groupby(partition, lambda row: row.source):
            for block_batches in batched(batches, _BATCHES_PER_BLOCK):
                records = np.frombuffer(
                    b"".join(row.content for row in block_batches), dtypes[source_idx]
                )
                residuals = dict.fromkeys(
                    ((source_idx, i) for i in range(n_boosters)),
                    records["residual"].copy(),
                )
                yield records["bins"].T.copy(), records["lot"].copy(), residuals

    n_rows = sum(sizes)
    n_cores = sources[0].batches.sparkSession.sparkContext.defaultParallelism
    tasks_per_wave = max(2, min(n_cores, n_rows * n_boosters // _LEAST_TASK_ROWS))
    n_tasks = tasks_per_wave * (n_rows // (n_cores * _MAX_ROWS_PER_TASK) + 1)

    def assign_partitions(source_idx: int) -> DataFrame:
        local_position = (
            monotonically_increasing_id() % _CIRCLE * _STRIDE % _CIRCLE * 2 / _CIRCLE
        )
        global_position = floor("turn") + (
            col("turn") % 1 * sizes[source_idx] + sum(sizes[:source_idx])
        ) / max(n_rows, 1)
        partition_id = floor(global_position * n_tasks / 2).cast("int")
        return (
            sources[source_idx]
            .batches.withColumn("turn", local_position)
            .withColumns({"source": lit(source_idx), "task": partition_id})
        )

    batches = reduce(DataFrame.union, map(assign_partitions, range(len(sources))))
    return (
        batches.repartitionById(n_tasks, "task")
        .sortWithinPartitions("source")
        .rdd.mapPartitions(deserialize_blocks)
    )


def _grow_trees(blocks: RDD, builders: dict[_Fit, _TreeBuilder]) -> None:
    """Grow all trees of one round to completion. Only histograms leave the executors."""
    reduce_depth = max(
        1, math.ceil(math.log(max(blocks.getNumPartitions(), 1), _TASKS_PER_SUM))
    )
    while requests := {
        model_key: builder.request()
        for model_key, builder in builders.items()
        if len(builder.lighter)
    }:
        sums = blocks.mapPartitions(partial(_compute_histograms, requests)).treeReduce(
            _merge_histograms, reduce_depth
        )
        for model_key, (_, n_nodes, widths, *_) in requests.items():
            builders[model_key].split(
                sums[model_key]
                if model_key in sums
                else np.zeros((n_nodes, sum(widths)), complex)
            )


def _compute_histograms(
    requests: dict[_Fit, _Request], blocks: Iterator[_Block]
) -> Iterator[dict]:
    """Compute the requested node histograms for each model with rows in this partition.

    Each bin is a complex number whose real part is the weight and whose imaginary part is the residual sum.
    """
    histograms = {}
    for columns, row_hashes, residuals in blocks:
        for model_key in residuals.keys() & requests.keys():
            splits, n_nodes, widths, *sampling_args = requests[model_key]
            if model_key not in histograms:
                histograms[model_key] = np.zeros((n_nodes, sum(widths)), complex)
            if (leaf_labels := places(splits, columns)).ndim:
                rows = np.flatnonzero(leaf_labels > 0)
                rows = rows.compress(is_sampled(row_hashes.take(rows), *sampling_args))
                node_offsets = (leaf_labels.take(rows) - 1).astype(np.intp) * sum(
                    widths
                )
                cells = (node_offsets + bins.take(rows) for bins in columns)
                increments = histogram_increments(1, residuals[model_key][rows])
            else:
                # Most rows are sampled, so at the root it is cheaper to zero-weight the rest than to filter them out.
                cells = columns
                increments = histogram_increments(
                    is_sampled(row_hashes, *sampling_args), residuals[model_key]
                )
            for column_offset, indices in zip(accumulate(widths, initial=0), cells):
                np.add.at(
                    histograms[model_key].ravel()[column_offset:], indices, increments
                )
    yield histograms


def _merge_histograms(
    sums: dict[_Fit, np.ndarray], others: dict[_Fit, np.ndarray]
) -> dict[_Fit, np.ndarray]:
    return (
        sums
        | others
        | {
            model_key: sums[model_key] + others[model_key]
            for model_key in sums.keys() & others.keys()
        }
    )


def _update_residuals(steps: Broadcast, block: _Block) -> _Block:
    """Return the block with the predictions of this round's trees subtracted from its residuals."""
    columns, row_hashes, residuals = block
    active_keys = residuals.keys() & steps.value.keys()
    return (
        columns,
        row_hashes,
        {key: residuals[key] - steps.value[key].taken(columns) for key in active_keys},
    )
