"""Test that learner comparison produces the same scores as separate fits with less computation."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from forkprint.ml.boosting import rounds
from forkprint.ml.boosting.forks import tree_to_splits, places
from forkprint.ml.datasets import split
from forkprint.ml.encoding import Encoding
from forkprint.ml.evaluation import (
    FoldScores,
    compare_learners,
    cross_validate,
    evaluate_holdout,
)
from forkprint.ml.forest import RandomForest
from forkprint.ml.forest.nodes import Splitter, traverse_tree
from forkprint.ml.interface import TrainingSet
from forkprint.ml.learners import Boosting, Ridge
from forkprint.runtime import materialize
from tests.support import collect_sorted_rows, table
from tests.test_boosting import SCHEMA, TASK
from tests.test_forest_growth import WIDTHS, fit_synthetic_forest

BOOSTER = Boosting(n_rounds=2, max_depth=3)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(11)
    (x, z), kind = rng.uniform(0, 20, (2, 1500)), rng.choice(list("abc"), 1500)
    y = 3 * np.sin(x / 3) + (kind == "b") * z / 5 + rng.normal(0, 0.3, 1500)
    df = table(spark, SCHEMA, zip(range(1500), x, z, kind, y))
    return materialize(
        df.withColumn("random_side", expr("IF(id % 5 = 4, 'test', 'train')"))
    )


def test_scores_match_separate_fits(examples):
    learners = [BOOSTER, RandomForest(n_trees=2, max_depth=3), Ridge()]
    expected = evaluate_holdout(learners, examples, TASK), cross_validate(
        learners, split(examples)[0], TASK, 2
    )
    for run, holdout_run, fold_scores in zip(
        compare_learners(learners, examples, TASK, 2), *expected, strict=True
    ):
        assert run.run_name == holdout_run.run_name
        assert run.figures() == pytest.approx(
            holdout_run.figures() | vars(fold_scores), abs=1e-12
        )


def test_folds_with_empty_train_or_test_set_have_no_score(examples):
    (run,) = compare_learners([BOOSTER], examples.filter("id IN (0, 4)"), TASK, 2)
    assert (run.scores.n_train, run.scores.n_test, run.folds) == (1, 1, FoldScores())


def test_joint_boosting_matches_separate_fits_across_dataset_sizes_and_bins(
    examples, monkeypatch
):
    subsets = (
        examples.filter(condition)
        for condition in ("true", "kind != 'a' AND id < 60", "id < 0")
    )
    training_sets = [
        TrainingSet(df.repartition(5), Encoding.fit(df, TASK)) for df in subsets
    ]
    expected = [
        collect_sorted_rows(BOOSTER.fit(*training_set).predict(examples))
        for training_set in training_sets
    ]
    monkeypatch.setattr(rounds, "_LEAST_TASK_ROWS", 300)
    assert [
        collect_sorted_rows(fit().predict(examples))
        for fit in BOOSTER.fit_each(training_sets)
    ] == expected


@pytest.mark.parametrize("depth", [1, 6, 14])
def test_routing_to_target_leaves_matches_tree_traversal(depth):
    tree, bins = fit_synthetic_forest(5000, depth)
    target_leaves = np.flatnonzero(tree["low"] > tree["high"])[::-2]
    leaf_to_slot = {leaf: slot for slot, leaf in enumerate(target_leaves, 1)}
    assert places(tree_to_splits(tree, target_leaves), bins.T).tolist() == [
        leaf_to_slot.get(node, 0) for node in traverse_tree(tree, bins, 0)[-1]
    ]


def test_forest_scans_input_twice_regardless_of_depth_and_releases_cache(
    spark, examples
):
    rows_read = spark.sparkContext.accumulator(0)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    instrumented_df = examples.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        examples.schema,
    )
    cached_before = set(get_cached_rdds())
    RandomForest(n_trees=2, max_depth=3, task_rows=200).fit(
        instrumented_df, Encoding.fit(examples, TASK)
    )
    assert rows_read.value == 2 * 1500
    assert set(get_cached_rdds()) <= cached_before


@pytest.mark.parametrize(
    ("bin_type", "share", "min_leaf"), [("u1", 1.0, 1), ("u1", 0.2, 4), ("u2", 0.7, 5)]
)
def test_histogram_splits_match_sort_based_splits_for_small_unordered_nodes(
    bin_type, share, min_leaf
):
    rng = np.random.default_rng(12)
    node_ids = rng.permutation(200).repeat(rng.geometric(0.05, 200))
    node_seeds = np.arange(200, dtype="u8")
    rows = (
        node_ids,
        rng.integers(0, WIDTHS, (len(node_ids), 3)).astype(bin_type),
        *rng.integers(1, 4, (2, len(node_ids))).astype(float),
    )
    splitter = Splitter.for_columns(WIDTHS, 2, None, min_leaf).drawing(share)
    expected = splitter.sorted_splits(*rows, node_seeds)
    assert len(expected) > 50
    assert np.array_equal(splitter.counted_splits(*rows, node_seeds), expected)
