"""Tests that the random forest matches an exhaustive split search and is independent of partitioning."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import rand

from forkprint.ml.binning import Binning
from forkprint.ml.datasets import Task
from forkprint.ml.encoding import Encoding
from forkprint.ml.evaluation import score
from forkprint.ml.forest import RandomForest, growth, model
from forkprint.ml.forest.model import Pruning
from forkprint.ml.forest.nodes import Splitter, leaves, bootstrap_counts, traverse_tree
from forkprint.ml.model_store import ModelStore
from forkprint.runtime import materialize
from tests.support import assert_same_rows, collect_sorted_rows, table

TASK = Task("made_up", ("id",), ("x", "noise"), ("kind",), "y")
SCHEMA = "id long, x double, noise double, kind string, y double"
FOREST = RandomForest(n_trees=8, max_depth=7, feature_share=0.7)


def predict_with_exhaustive_tree(bins, weights, targets, depth, min_leaf):
    """Predict each row with a tree fitted by exhaustive split search over two ordinal features and one categorical."""

    def squared_error(mask):
        return (
            np.cov(targets[mask], aweights=weights[mask], ddof=0) * weights[mask].sum()
        )

    splits = [
        bins[:, feature] <= value
        for feature in (0, 1)
        for value in np.unique(bins[:, feature])
    ]
    splits += [bins[:, 2] == value for value in np.unique(bins[:, 2])]
    valid_splits = [
        split
        for split in splits
        if min(weights[split].sum(), weights[~split].sum()) >= min_leaf
    ]
    predictions = np.full(len(bins), np.average(targets, weights=weights))
    if depth and valid_splits:
        best_split = min(
            valid_splits, key=lambda split: squared_error(split) + squared_error(~split)
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = predict_with_exhaustive_tree(
                bins[mask], weights[mask], targets[mask], depth - 1, min_leaf
            )
    return predictions


@pytest.mark.parametrize(("depth", "min_leaf"), [(1, 1), (4, 1), (30, 7)])
def test_tree_matches_exhaustive_search(depth, min_leaf):
    rng = np.random.default_rng(depth)
    bins = rng.integers([0, 0, 1], [200, 6, 5], (250, 3)).astype("u1")
    weights = rng.integers(1, 4, 250).astype(float)
    targets = np.rint(
        1000 * (np.sin(bins[:, 0] / 30) + (bins[:, 2] == 2) + rng.normal(0, 0.3, 250))
    )
    splitter = Splitter.for_columns([200, 6, 5], 2, depth, min_leaf)
    nodes = splitter.finish(leaves(0, 1), np.zeros(250, int), bins, weights, targets)
    expected = predict_with_exhaustive_tree(bins, weights, targets, depth, min_leaf)
    assert nodes["value"][traverse_tree(nodes, bins, 0)[-1]] == pytest.approx(
        expected, abs=1e-3
    )


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    counts_a, counts_b = (
        bootstrap_counts(np.arange(200_000, dtype="u8"), np.uint64(seed))
        for seed in (1 << 40, 1 << 41)
    )
    assert (counts_a.mean(), counts_a.var(), (counts_a == 0).mean()) == pytest.approx(
        (1, 1, 1 / math.e), abs=0.015
    )
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.01


@pytest.fixture(scope="module")
def sides(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 6, 3000)
    noise = rng.normal(size=3000)
    kind = rng.choice(list("abc"), 3000)
    df = materialize(
        table(
            spark,
            SCHEMA,
            zip(range(3000), x, noise, kind, 3 * np.sin(x) + 2 * (kind == "b")),
        )
    )
    return df.filter("id >= 500"), df.filter("id < 500")


@pytest.fixture(scope="module")
def fitted(sides):
    return FOREST.fit(sides[0], Encoding.fit(sides[0], TASK))


def test_holdout_r2_and_feature_importances(sides, fitted):
    assert score(fitted, sides[1]).r2 > 0.95
    importances = fitted.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert sorted(importances, key=importances.get)[-2:] == ["kind=b", "x"]
    assert importances["noise"] < 0.02


def test_forest_is_independent_of_partitioning_and_task_size(sides, fitted):
    train_df, test_df = sides
    repartitioned_model = replace(FOREST, task_rows=150).fit(
        train_df.orderBy(rand()).repartition(5), fitted.encoding
    )
    assert_same_rows(repartitioned_model.predict(test_df), fitted.predict(test_df))


def test_prediction_falls_back_to_join_when_forest_is_too_large_to_broadcast(
    sides, fitted, monkeypatch
):
    monkeypatch.setattr(model, "_SHIFT_BYTES", 4000)
    assert_same_rows(
        fitted.predict(sides[1], max_broadcast_nodes=500), fitted.predict(sides[1])
    )


def test_forest_trained_in_tree_groups_and_pruned_by_join_matches_broadcast(
    sides, fitted, monkeypatch
):
    monkeypatch.setattr(growth, "MAX_BROADCAST_NODES", 400)
    grouped_model = replace(FOREST, task_rows=600).fit(sides[0], fitted.encoding)
    assert grouped_model.parts.select("grove").distinct().count() == 2
    prunings = [Pruning(8), Pruning(6, 1), Pruning(3, 5, 30), Pruning(7, None, 900)]
    join_rows, broadcast_rows = (
        collect_sorted_rows(forest.predict_pruned(sides[1], prunings))
        for forest in (grouped_model, fitted)
    )
    assert np.array([row[-1] for row in join_rows]) == pytest.approx(
        np.array([row[-1] for row in broadcast_rows])
    )


@pytest.mark.parametrize("n_bins", [64, 256])
def test_binning_preserves_resolution_in_sparse_upper_tail(spark, n_bins):
    x = np.random.default_rng(7).lognormal(0, 2, 60_000)
    df = table(
        spark, SCHEMA, [(i, value, i % 3 - 1, "a", 0.0) for i, value in enumerate(x)]
    )
    continuous_edges, discrete_edges = Binning.fit(
        df, Encoding.fit(df, TASK), n_bins
    ).edges
    bin_counts = np.bincount(np.searchsorted(continuous_edges, x))
    assert 0.9 * n_bins < len(bin_counts) <= n_bins
    assert bin_counts[-1] < 10 and bin_counts.max() < 2 * len(x) / n_bins
    assert discrete_edges == [-0.5, 0.5]


def test_pruning_larger_forest_matches_training_smaller_forest(sides, fitted):
    train_df, test_df = sides
    deep_forest = replace(FOREST, n_trees=11, max_depth=None, min_split=40)
    combined_df = RandomForest.predict_for_kin(
        [FOREST, deep_forest], train_df, test_df, fitted.encoding
    )
    for index, forest in enumerate(
        [fitted, deep_forest.fit(train_df, fitted.encoding)]
    ):
        actual_df = combined_df.select(
            *test_df.columns, combined_df.predictions[index].alias("prediction")
        )
        assert_same_rows(actual_df, forest.predict(test_df))


def test_reloaded_forest_preserves_predictions_and_handles_unseen_values(
    spark, fitted, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.save("waves", FOREST, fitted, note="kept")
    df = table(
        spark,
        SCHEMA,
        [
            (1, 1.5, 0.0, "z", None),
            (2, 1.5, 0.0, None, None),
            (3, 1e9, -1e9, "a", None),
        ],
    )
    predictions = store.load("waves").predict(df)
    assert_same_rows(predictions, fitted.predict(df))
    unseen_pred, null_pred, outlier_pred = (
        row.prediction for row in predictions.orderBy("id").collect()
    )
    assert unseen_pred == null_pred
    assert math.isfinite(outlier_pred)
    assert store.description("waves")["note"] == "kept"


@pytest.mark.parametrize("targets", [[2.5] * 40, [1.0, 4.0]])
def test_predicts_target_mean_when_no_split_is_possible(spark, targets):
    df = table(
        spark, SCHEMA, [(i, float(i), 0.0, "a", y) for i, y in enumerate(targets)]
    )
    predictions = FOREST.fit(df, Encoding.fit(df, TASK)).predict(df)
    assert {row.prediction for row in predictions.collect()} == {2.5}
