"""Test gradient boosting trained on cached blocks."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array

from forkprint.ml.binning import Binning
from forkprint.ml.boosting import rounds
from forkprint.ml.boosting.sieve import Steps
from forkprint.ml.datasets import Task
from forkprint.ml.encoding import Encoding
from forkprint.ml.evaluation import cross_validate
from forkprint.ml.forest.nodes import traverse_tree
from forkprint.ml.learners import Boosting
from forkprint.runtime import materialize
from tests.support import to_sorted_pandas, collect_sorted_rows, table
from tests.test_forest_growth import WIDTHS, fit_synthetic_forest

TASK = Task("made_up", ("id",), ("x", "z"), ("kind",), "y")
SCHEMA = "id bigint, x double, z double, kind string, y double"
BOOSTER = Boosting(n_rounds=3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    (x, z), kind = rng.integers(0, 20, (2, 2000)).astype(float), rng.choice(
        list("abc"), 2000
    )
    y = 3 * np.sin(x / 3) + (kind == "b") * z / 5 + rng.normal(0, 0.3, 2000)
    return materialize(table(spark, SCHEMA, zip(range(2000), x, z, kind, y)))


@pytest.fixture(scope="module")
def encoding(rows):
    return Encoding.fit(rows, TASK)


def test_predictions_match_mllib_without_subsampling(rows, encoding):
    actual_df = (
        replace(BOOSTER, row_share=1.0, feature_share=1.0)
        .fit(rows, encoding)
        .predict(rows)
    )
    features_df = rows.withColumn(
        "features", array_to_vector(array(*encoding.slots().values()))
    )
    # Halve the step size because MLlib fits twice the residual (the negative gradient of the squared error).
    mllib_model = GBTRegressor(
        labelCol="y", maxIter=3, maxDepth=3, stepSize=BOOSTER.learning_rate / 2
    ).fit(features_df)
    expected = to_sorted_pandas(mllib_model.transform(features_df).drop("features"))[
        "prediction"
    ]
    assert to_sorted_pandas(actual_df)["prediction"].to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-4
    )


def test_fit_is_invariant_to_partitioning_and_checkpointing_and_releases_cache(
    spark, rows, encoding, monkeypatch
):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    expected = collect_sorted_rows(BOOSTER.fit(rows, encoding).predict(rows))
    for name, value in {
        "_LEAST_TASK_ROWS": 250,
        "_TASKS_PER_SUM": 3,
        "_ROUNDS_PER_CHECKPOINT": 1,
    }.items():
        monkeypatch.setattr(rounds, name, value)
    assert (
        collect_sorted_rows(BOOSTER.fit(rows.repartition(7), encoding).predict(rows))
        == expected
    )
    assert set(get_cached_rdds()) <= cached_before


def test_histograms_below_root_count_at_most_half_of_sampled_rows(
    rows, encoding, monkeypatch
):
    counts = []
    original_split = rounds._TreeBuilder.split
    monkeypatch.setattr(
        rounds._TreeBuilder,
        "split",
        lambda *args: counts.append(args[1].real.sum()) or original_split(*args),
    )
    replace(BOOSTER, n_rounds=1).fit(rows, encoding)
    root_count, *lower_level_counts = np.array(counts) / 3
    assert root_count == pytest.approx(0.8 * 2000, rel=0.05)
    assert len(lower_level_counts) == 2 and max(lower_level_counts) <= root_count / 2


def test_trees_subsample_rows_independently():
    row_hashes = np.random.default_rng(9).integers(2**32, size=200_000, dtype="u4")
    first, second = (
        rounds.is_sampled(row_hashes, seed, 0.8) for seed in (0x1234ABCD, 0x9876FEDC)
    )
    assert (first.mean(), second.mean(), (first & second).mean()) == pytest.approx(
        (0.8, 0.8, 0.64), abs=0.005
    )
    assert rounds.is_sampled(row_hashes, 5, 1.0).all()


@pytest.mark.parametrize("depth", [1, 6, 9])
def test_leaf_value_lookup_matches_tree_traversal(depth):
    tree, bins = fit_synthetic_forest(5000, depth)
    leaf_values = Steps.of(tree, Binning([], WIDTHS)).taken(bins.T)
    assert np.array_equal(leaf_values, tree["value"][traverse_tree(tree, bins, 0)[-1]])


@pytest.mark.parametrize(("n_rows", "row_share"), [(1, 0.001), (40, 0.8)])
def test_predicts_mean_when_rows_are_unsplittable_or_unsampled(
    spark, n_rows, row_share
):
    constant_label_df = table(
        spark,
        SCHEMA,
        [(row_id, float(row_id), 0.0, "a", 2.5) for row_id in range(n_rows)],
    )
    model = replace(BOOSTER, row_share=row_share).fit(
        constant_label_df, Encoding.fit(constant_label_df, TASK)
    )
    unseen_df = table(
        spark, SCHEMA, [(1, 1e9, -1e9, "z", None), (2, 0.0, 0.0, None, None)]
    )
    assert {
        row.prediction
        for row in model.predict(constant_label_df.union(unseen_df)).collect()
    } == {2.5}


def test_compatible_boosters_share_passes_and_match_separate_fits(
    rows, encoding, monkeypatch
):
    boosters = [
        BOOSTER,
        Boosting(
            n_rounds=2, max_depth=4, learning_rate=0.2, row_share=0.7, feature_share=1.0
        ),
    ]
    expected = [
        to_sorted_pandas(booster.fit(rows, encoding).predict(rows))["prediction"]
        for booster in boosters
    ]
    reduce_calls, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD, "treeReduce", lambda *args: reduce_calls.append(args) or tree_reduce(*args)
    )
    actual = to_sorted_pandas(Boosting.predict_for_kin(boosters, rows, rows, encoding))[
        "predictions"
    ]
    assert (
        boosters[0].kinship()
        == boosters[1].kinship()
        != replace(BOOSTER, n_bins=64).kinship()
    )
    assert np.array_equal(np.stack(actual), np.column_stack(expected))
    assert len(reduce_calls) == 4 + 4 + 3


def test_cross_validation_uses_one_pass_per_tree_level_per_fold(rows, monkeypatch):
    partition_counts, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda *args: partition_counts.append(args[0].getNumPartitions())
        or tree_reduce(*args),
    )
    (scores,) = cross_validate([BOOSTER], rows, TASK, n_folds=2)
    assert partition_counts == [2] * (2 * BOOSTER.n_rounds * BOOSTER.max_depth)
    assert scores.cv_r2_mean > 0.7
