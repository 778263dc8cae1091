"""Tests that random forest and ridge training optimizations reduce cost without changing results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from forkprint.ml.encoding import Encoding
from forkprint.ml.forest import RandomForest
from forkprint.ml.forest.crates import LeafBatch, Plan, pack_sampled_rows
from forkprint.ml.forest.nodes import (
    SPLIT_DTYPE,
    apply_splits,
    leaves,
    bootstrap_counts,
)
from forkprint.ml.learners import Ridge
from forkprint.runtime import materialize
from tests.support import to_sorted_pandas, table
from tests.test_boosting import SCHEMA, TASK

N_ROWS = 2000


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(13)
    (x, z), kind = rng.uniform(0, 1, (2, N_ROWS)), rng.choice(list("abc"), N_ROWS)
    return materialize(
        table(
            spark, SCHEMA, zip(range(N_ROWS), x, z, kind, x - 2 * z + 9 * (kind == "b"))
        )
    )


@pytest.fixture(scope="module")
def encoding(rows):
    return Encoding.fit(rows, TASK)


def test_trees_with_same_root_split_share_shuffled_rows(rows, encoding, monkeypatch):
    shuffle_bytes = []
    original_repartition = type(rows).repartitionById

    def record_shuffle_bytes(df, *args):
        shuffle_bytes.append(df.agg(F.sum(length("content"))).first()[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(type(rows), "repartitionById", record_shuffle_bytes)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    RandomForest(n_trees=40, max_depth=3).fit(rows, encoding)
    assert 0 < sum(shuffle_bytes) < 40 * N_ROWS


@pytest.mark.parametrize("n_twins", [1, 2, 15])
def test_leaf_batch_recovers_bootstrap_rows_and_weights_for_each_tree(n_twins):
    rng = np.random.default_rng(14)
    row_dtype = np.dtype([("bins", "u2", (3,)), ("target", "f4")])
    records = np.asarray(
        np.rec.fromarrays(
            [rng.integers(999, size=(20_000, 3)), np.arange(20_000)], row_dtype
        )
    )
    row_seeds, tree_seeds = (
        rng.integers(2**64, size=size, dtype="u8") for size in (len(records), n_twins)
    )
    byte_planes = records.view("u1").reshape(len(records), -1).T
    leaf_ids = list(range(n_twins))
    payloads = [
        pack_sampled_rows(byte_planes[:, block], row_seeds[block], tree_seeds)
        for block in (slice(30), slice(30, None))
    ]
    leaf_batch = LeafBatch(
        [
            pa.record_batch({"twins": [leaf_ids], "content": [payload]})
            for payload in payloads
        ],
        row_dtype,
    )
    row_leaf_ids, *sampled_arrays = leaf_batch.drawn(np.array(leaf_ids))
    for leaf_id, tree_seed in enumerate(tree_seeds):
        weights = bootstrap_counts(row_seeds, tree_seed)
        for actual, expected in zip(
            sampled_arrays, (records["bins"], weights, records["target"]), strict=True
        ):
            assert np.array_equal(
                actual[row_leaf_ids == leaf_id], expected[weights > 0]
            )


@pytest.mark.parametrize("n_thresholds", [1, 7, 300])
def test_batch_and_task_sizes_are_bounded_for_shared_and_distinct_splits(n_thresholds):
    splits = np.zeros(300, SPLIT_DTYPE)
    thresholds = np.arange(300) % n_thresholds
    splits["node"], splits["high"] = np.arange(300), thresholds
    splits["weight"] = np.column_stack([1000 - thresholds, 10 + thresholds])
    top_nodes = apply_splits(leaves(0, 300), splits)
    is_small = top_nodes["depth"] == 1
    part_ids, batch_ids, task_ids = (
        ids[is_small] for ids in Plan.of(top_nodes, is_small, task_rows=1000, cores=4)
    )
    weights = top_nodes["weight"][is_small]
    row_set_ids = (2 * thresholds[:, None] + np.arange(2)).ravel()
    first_indices = np.unique([batch_ids, row_set_ids], axis=1, return_index=True)[1]
    assert np.bincount(batch_ids[first_indices], weights[first_indices]).max() <= 1250
    assert np.bincount(task_ids, weights).max() <= 17_000
    assert len(set(zip(part_ids, batch_ids))) == len(set(part_ids)) and len(
        set(zip(batch_ids, task_ids))
    ) == len(set(batch_ids))


def test_ridge_scans_input_once(spark, rows, encoding):
    rows_read = spark.sparkContext.accumulator(0)
    Ridge().fit(
        rows.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            rows.schema,
        ),
        encoding,
    )
    assert rows_read.value == N_ROWS


def test_unregularized_ridge_recovers_linear_target(rows, encoding):
    predictions = to_sorted_pandas(Ridge(alpha=0.0).fit(rows, encoding).predict(rows))
    assert predictions["prediction"].to_numpy() == pytest.approx(
        predictions["y"].to_numpy(), abs=1e-9
    )
