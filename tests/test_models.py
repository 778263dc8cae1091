"""Tests for regression model training, tuning and prediction."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expm1, expr, input_file_name, lit

from forkprint.ml import datasets, queries
from forkprint.ml.datasets import FOOTPRINT_TASK, Task
from forkprint.ml.encoding import Encoding
from forkprint.ml.evaluation import cross_validate, evaluate_holdout, random_search
from forkprint.ml.forest import RandomForest
from forkprint.ml.learners import Boosting, MeanBaseline, Ridge
from forkprint.ml.model_store import ModelStore
from forkprint.operators.sampling import lot
from forkprint.warehouse.store import open_star
from tests.support import assert_same_rows, to_sorted_pandas, table


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return datasets.repartition_for_training(
        datasets.build_footprint_examples(open_star(spark, small_dir))
    )


def closed_form_ridge(pdf: pd.DataFrame) -> dict[str, float]:
    numeric = pdf[list(FOOTPRINT_TASK.numeric)]
    standardized = ((numeric - numeric.mean()) / numeric.std(ddof=0)).fillna(0)
    one_hot = pd.get_dummies(pdf[["category", "region"]], prefix_sep="=", dtype=float)
    design = standardized.join(one_hot).assign(intercept=1.0)
    penalty = np.diag(design.columns != "intercept")
    return dict(
        zip(
            design.columns,
            np.linalg.solve(design.T @ design + penalty, design.T @ pdf["log_co2"]),
        )
    )


def test_ridge_coefficients_match_closed_form(spark, odd_dir):
    pdf = to_sorted_pandas(datasets.build_footprint_examples(open_star(spark, odd_dir)))
    coefficients = dict(queries.ridge_coefficients(spark, odd_dir).collect())
    assert coefficients == pytest.approx(closed_form_ridge(pdf), abs=1e-8)


def test_ridge_matches_closed_form_with_constant_features(examples):
    constant_df = examples.withColumns({"population": lit(7), "region": lit("Asia")})
    (run,) = evaluate_holdout([Ridge()], constant_df, FOOTPRINT_TASK)
    expected = closed_form_ridge(to_sorted_pandas(datasets.split(constant_df)[0]))
    assert {
        "intercept": run.model.intercept,
        **run.model.coefficients,
    } == pytest.approx(expected, abs=1e-8)


def test_splits_hold_out_twenty_percent_of_rows_or_whole_countries(spark, medium_dir):
    splits = to_sorted_pandas(queries.holdout_splits(spark, medium_dir))
    assert abs((splits["random_side"] == "test").mean() - 0.2) < 2 / math.sqrt(
        len(splits)
    )
    splits_by_country = splits.groupby("iso3")["country_side"].agg(set)
    assert (splits_by_country.map(len) == 1).all()
    assert (splits_by_country == {"test"}).sum() == math.ceil(
        len(splits_by_country) / 5
    )


def test_country_split_is_order_independent_and_has_exact_test_size(spark):
    country_codes = table(spark, "iso3 string", [(f"C{i % 15}",) for i in range(60)])
    split_df = datasets.with_country_split(country_codes)
    assert split_df.where("country_side = 'test'").count() == 12
    assert_same_rows(
        datasets.with_country_split(country_codes.repartition(7)), split_df
    )


def test_predictions_for_largest_quantities_increase_with_production(spark, medium_dir):
    df = datasets.repartition_for_training(
        datasets.build_footprint_examples(open_star(spark, medium_dir))
    )
    forest = RandomForest(n_trees=20).fit(df, Encoding.fit(df, FOOTPRINT_TASK))
    largest_df = df.orderBy(desc("quantite_1000t")).limit(df.count() // 250)
    baseline_total, scaled_total = (
        forest.predict(
            largest_df.withColumn("quantite_1000t", col("quantite_1000t") * multiplier)
        )
        .agg(F.sum(expm1("prediction")))
        .first()[0]
        for multiplier in (1, 1.5)
    )
    assert scaled_total > 1.02 * baseline_total


def test_cross_validation_scores_out_of_fold_predictions(examples):
    pdf = to_sorted_pandas(
        examples.withColumn("lot", lot(FOOTPRINT_TASK.key, 42, "fold"))
    )
    target = pdf["log_co2"]
    fold_ids = (pdf["lot"] * 3).astype(int)
    splits = [(target[fold_ids != i], target[fold_ids == i]) for i in range(3)]
    r2 = [
        1 - ((test - train.mean()) ** 2).mean() / test.var(ddof=0)
        for train, test in splits
    ]
    (scores,) = cross_validate([MeanBaseline()], examples, FOOTPRINT_TASK, n_folds=3)
    assert (scores.cv_r2_mean, scores.cv_r2_std) == pytest.approx(
        (np.mean(r2), np.std(r2))
    )


def test_random_search_tries_distinct_hyperparameters_and_refits_best(examples):
    search_space = {"max_depth": (1, 2, None), "feature_share": ("sqrt", 1.0)}
    search = random_search(
        RandomForest(n_trees=4),
        search_space,
        examples,
        FOOTPRINT_TASK,
        n_trials=3,
        n_folds=2,
    )
    trial_numbers, trial_params, cv_r2, is_best, test_r2 = zip(*search.outcomes())
    assert trial_numbers == (1, 2, 3)
    assert len({str(params) for params in trial_params}) == 3
    assert (
        is_best
        == tuple(value == max(cv_r2) for value in cv_r2)
        == tuple(value is not None for value in test_r2)
    )
    assert search.winner.learner == RandomForest(n_trees=4, **trial_params[search.best])


def test_each_boosting_round_shrinks_residuals_by_learning_rate(spark, tmp_path):
    task = Task("made_up", ("id",), ("big", "small"), ("kind",), "y")
    df = spark.range(40).selectExpr(
        "id", "id % 2 AS big", "id div 20 AS small", "'a' AS kind"
    )
    df = df.withColumn("y", expr("100D * big + small"))
    stumps = Boosting(
        n_rounds=4, max_depth=1, learning_rate=0.25, row_share=1.0, feature_share=1.0
    )
    store = ModelStore(spark, str(tmp_path))
    store.save("stumps", stumps, stumps.fit(df, Encoding.fit(df, task)))
    # The first stump fits `big` without shrinkage, leaving residuals of 0.5 for the remaining three rounds.
    errors = to_sorted_pandas(
        store.load("stumps").predict(df).select(F.abs(col("y") - col("prediction")))
    )
    assert errors.to_numpy() == pytest.approx(0.5 * 0.75**3)


def test_boosted_residuals_cover_train_and_test_sets(spark, small_dir, examples):
    pdf = to_sorted_pandas(
        queries.boosted_model_residuals(spark, small_dir, n_rounds=4)
    )
    assert len(pdf) == examples.count()
    assert (pdf["residual"] == pdf["log_co2"] - pdf["predicted"]).all()
    test_pdf = pdf.query("random_side == 'test'")
    assert 1 - (test_pdf["residual"] ** 2).mean() / test_pdf["log_co2"].var() > 0.9


def test_examples_with_same_area_and_year_are_stored_in_one_file(examples):
    files = to_sorted_pandas(
        examples.select("area", "year", input_file_name().alias("file"))
    )
    assert files["file"].nunique() > 1
    assert files.groupby(["area", "year"])["file"].nunique().max() == 1
