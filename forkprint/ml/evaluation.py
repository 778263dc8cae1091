"""Holdout evaluation, cross-validation and random search for any learner."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import product
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, sqrt, struct, var_pop, when

from forkprint.ml.datasets import RANDOM_PROTOCOL, Task, split
from forkprint.ml.encoding import Encoding
from forkprint.ml.interface import Learner, Model, TrainingSet
from forkprint.operators.sampling import lot
from forkprint.runtime import scratch_scope, run_concurrently
from forkprint.vocabulary import SEED


@dataclass(frozen=True)
class Scores:
    """Regression metrics on the test set. Metrics are ``None`` if the training or test set is empty."""

    n_train: int
    n_test: int
    rmse: float | None = None
    mae: float | None = None
    r2: float | None = None


@dataclass(frozen=True)
class FoldScores:
    """Mean and population standard deviation of R² over the folds that could be scored."""

    cv_r2_mean: float | None = None
    cv_r2_std: float | None = None

    @classmethod
    def of(cls, r2_scores: Sequence[float]) -> FoldScores:
        """Summarize the per-fold ``r2_scores``."""
        return cls(fmean(r2_scores), pstdev(r2_scores)) if r2_scores else cls()


@dataclass(frozen=True)
class EvaluationRun:
    """The result of evaluating a learner under one protocol. ``model`` is ``None`` if the training set is empty."""

    task: Task
    protocol: str
    name: str
    learner: Learner
    test: DataFrame
    model: Model | None
    scores: Scores
    folds: FoldScores = field(default_factory=FoldScores)

    @property
    def run_name(self) -> str:
        """The name under which the run is logged, such as ``ridge__aleatoire``."""
        return f"{self.name}__{self.protocol}"

    def figures(self) -> dict[str, float | None]:
        """Return all row counts and metrics, keyed by name."""
        return {
            "n_rows": self.scores.n_train + self.scores.n_test,
            **vars(self.scores),
            **vars(self.folds),
        }


def _errors(task: Task, prediction: Column) -> Column:
    """Build an aggregate expression for the test set fields of :class:`Scores`."""
    target = col(task.target)
    error = target - prediction
    mse = avg(error * error)
    variance = when(F.min(target) < F.max(target), var_pop(target))
    return struct(
        count("*").alias("n_test"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - mse / variance).alias("r2"),
    )


def score(model: Model, test_df: DataFrame) -> Scores:
    """Compute a model's metrics on ``test_df`` in one pass."""
    (metrics,) = (
        model.predict(test_df)
        .agg(_errors(model.encoding.task, col("prediction")))
        .first()
    )
    return Scores(model.encoding.scaling.n_rows, **metrics.asDict())


@dataclass(frozen=True)
class _TrainTestSplit:
    """A train/test split, with the encoding fitted on the training set."""

    train: DataFrame
    test: DataFrame
    encoding: Encoding

    @classmethod
    def of(cls, train_df: DataFrame, test_df: DataFrame, task: Task) -> _TrainTestSplit:
        return cls(train_df, test_df, Encoding.fit(train_df, task))

    def evaluate(self, learner: Learner) -> tuple[Model | None, Scores]:
        if not self.encoding.scaling.n_rows:
            return None, Scores(0, self.test.count())
        model = learner.fit(self.train, self.encoding)
        return model, score(model, self.test)

    @scratch_scope()
    def r2_of(self, learners: Sequence[Learner]) -> dict[Learner, float]:
        """Return R², where defined, for learners that can share a fit. The fitted model is discarded."""
        if not self.encoding.scaling.n_rows:
            return {}
        predictions_df = learners[0].predict_for_kin(
            learners, self.train, self.test, self.encoding
        )
        metrics = (
            _errors(self.encoding.task, col("predictions")[index])
            for index in range(len(learners))
        )
        return {
            learner: row.r2
            for learner, row in zip(learners, predictions_df.agg(*metrics).first())
            if row.r2 is not None
        }


def evaluate_holdout(
    learners: Sequence[Learner],
    examples: DataFrame,
    task: Task,
    protocol: str = RANDOM_PROTOCOL,
) -> list[EvaluationRun]:
    """Fit each learner on the protocol's training set and score it on the test set."""
    holdout = _TrainTestSplit.of(*split(examples, protocol), task)
    results = run_concurrently(
        examples.sparkSession,
        *(partial(holdout.evaluate, learner) for learner in learners),
    )
    return [
        EvaluationRun(
            task, protocol, learner.family, learner, holdout.test, model, scores
        )
        for learner, (model, scores) in zip(learners, results)
    ]


def _build_folds(
    rows: DataFrame, task: Task, n_folds: int, seed: int
) -> list[_TrainTestSplit]:
    """Build one train/test split per fold, holding out that fold as the test set."""
    fold_id = floor(lot(task.key, seed, "fold") * n_folds)

    def build_split(fold: int) -> _TrainTestSplit:
        return _TrainTestSplit.of(
            rows.filter(fold_id != fold), rows.filter(fold_id == fold), task
        )

    return run_concurrently(
        rows.sparkSession, *(partial(build_split, fold) for fold in range(n_folds))
    )


def cross_validate(
    learners: Sequence[Learner],
    rows: DataFrame,
    task: Task,
    n_folds: int,
    seed: int = SEED,
) -> list[FoldScores]:
    """Score every learner on the same folds. Both the encoding and the model are fitted without the held-out fold."""
    learner_groups = defaultdict(list)
    for learner in learners:
        learner_groups[learner.kinship()].append(learner)
    folds = _build_folds(rows, task, n_folds, seed)
    results = run_concurrently(
        rows.sparkSession,
        *(
            partial(fold.r2_of, group)
            for group in learner_groups.values()
            for fold in folds
        ),
    )
    return [
        FoldScores.of([r2[learner] for r2 in results if learner in r2])
        for learner in learners
    ]


def compare_learners(
    learners: Sequence[Learner],
    examples: DataFrame,
    task: Task,
    n_folds: int,
    seed: int = SEED,
) -> list[EvaluationRun]:
    """Return :func:`evaluate_holdout` runs for the random split, with :func:`cross_validate` scores on its training set.

    Each learner fits the full training set and all folds together so they can share passes over the data. Learners run
    sequentially: if run concurrently, one learner's short passes would queue behind another's long-running tasks.
    """
    spark, (train_df, test_df) = examples.sparkSession, split(examples)
    holdout, folds = run_concurrently(
        spark,
        partial(_TrainTestSplit.of, train_df, test_df, task),
        partial(_build_folds, train_df, task, n_folds, seed),
    )
    if not holdout.encoding.scaling.n_rows:
        return evaluate_holdout(learners, examples, task)
    folds = [fold for fold in folds if fold.encoding.scaling.n_rows]

    def fit_and_evaluate(learner: Learner, fit: Callable[[], Model]) -> EvaluationRun:
        model = fit()
        return EvaluationRun(
            task,
            RANDOM_PROTOCOL,
            learner.family,
            learner,
            test_df,
            model,
            score(model, test_df),
        )

    @scratch_scope()
    def score_fold(fit: Callable[[], Model], fold: _TrainTestSplit) -> float | None:
        return score(fit(), fold.test).r2

    def evaluate_learner(learner: Learner) -> EvaluationRun:
        holdout_fit, *fold_fits = learner.fit_each(
            [
                TrainingSet(data_split.train, data_split.encoding)
                for data_split in (holdout, *folds)
            ]
        )
        fold_jobs = (
            partial(score_fold, fit, fold) for fit, fold in zip(fold_fits, folds)
        )
        run, *r2_scores = run_concurrently(
            spark, partial(fit_and_evaluate, learner, holdout_fit), *fold_jobs
        )
        return replace(
            run,
            folds=FoldScores.of([value for value in r2_scores if value is not None]),
        )

    return [evaluate_learner(learner) for learner in learners]


def argsort_descending(values: Sequence[float | None]) -> list[int]:
    """Return the indices that stably sort ``values`` in descending order, with ``None`` last."""
    return sorted(
        range(len(values)),
        key=lambda index: (values[index] is None, -(values[index] or 0)),
    )


@dataclass(frozen=True)
class SearchResult:
    """Random search results: each trial's hyperparameters and fold scores, plus the best trial's index and refitted run."""

    trials: list[dict]
    folds: list[FoldScores]
    best: int
    winner: EvaluationRun

    def outcomes(self) -> Iterator[tuple[int, dict, float | None, bool, float | None]]:
        """Yield each trial's 1-based number, hyperparameters, mean CV R², whether it is the best and, if so, its test R²."""
        for index, (params, fold_scores) in enumerate(zip(self.trials, self.folds)):
            is_best = index == self.best
            yield index + 1, params, fold_scores.cv_r2_mean, is_best, (
                self.winner.scores.r2 if is_best else None
            )


def random_search(
    learner: Learner,
    search_space: Mapping[str, Sequence],
    examples: DataFrame,
    task: Task,
    n_trials: int,
    n_folds: int,
    seed: int = SEED,
) -> SearchResult:
    """Cross-validate hyperparameters sampled from ``search_space`` on the random split's training set; test only the best."""
    grid = list(product(*search_space.values()))
    sampled = random.Random(seed).sample(grid, min(n_trials, len(grid)))
    trials = [dict(zip(search_space, values)) for values in sampled]
    learners = [replace(learner, **params) for params in trials]
    cv_scores = cross_validate(learners, split(examples)[0], task, n_folds, seed)
    best_index = argsort_descending([scores.cv_r2_mean for scores in cv_scores])[0]
    (best_run,) = evaluate_holdout([learners[best_index]], examples, task)
    return SearchResult(
        trials,
        cv_scores,
        best_index,
        replace(best_run, name=f"{learner.family}_tuned", folds=cv_scores[best_index]),
    )
