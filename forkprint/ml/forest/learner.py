"""The random forest learner and its hyperparameters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint, xxhash64

from forkprint.ml.binning import DEFAULT_BINS, Binning, build_features_column
from forkprint.ml.encoding import Encoding
from forkprint.ml.forest.growth import grow_trees, in_blocks, max_trees_per_group
from forkprint.ml.forest.model import ForestModel, Pruning
from forkprint.ml.forest.nodes import Splitter, leaves
from forkprint.ml.interface import Learner
from forkprint.runtime import materialize
from forkprint.vocabulary import SEED

# Targets are quantized to this many bits of precision relative to their standard deviation.
_TARGET_BITS = 16


@dataclass(frozen=True)
class RandomForest(Learner):
    """Bagged regression trees; each split considers a random ``feature_share`` of the encoded features.

    Numeric features are discretized into at most ``n_bins`` bins; more bins allow finer splits but cost more.
    ``task_rows`` only controls whether a node is split across the cluster or within one task, not which split is chosen.
    """

    family: ClassVar[str] = "random_forest"
    n_trees: int = 120
    max_depth: int | None = 14
    min_leaf: int = 5
    min_split: int = 2
    feature_share: float | str = 1.0
    seed: int = SEED
    n_bins: int = DEFAULT_BINS
    task_rows: int = 1_000_000

    def fit(self, rows: DataFrame, encoding: Encoding) -> ForestModel:
        task, scaling = encoding.task, encoding.scaling
        binning = Binning.fit(rows, encoding, self.n_bins)
        splitter = Splitter.for_columns(
            binning.widths,
            len(binning.edges),
            self.max_depth,
            self.min_leaf,
            self.min_split,
        ).drawing(self.feature_share)
        target_scale = 2.0 ** (
            math.frexp(scaling.deviations[task.target])[1] - _TARGET_BITS
        )
        examples = rows.select(
            build_features_column(encoding),
            rint(col(task.target) / target_scale).alias("target"),
            xxhash64(*task.key).alias("lot"),
        )
        roots = leaves(0, self.n_trees)
        roots["lot"] = np.random.default_rng(self.seed).integers(
            2**64, size=self.n_trees, dtype="u8"
        )
        roots["value"] = round(scaling.means[task.target] / target_scale)
        roots["weight"] = roots["parent_weight"] = np.inf
        group_size = max_trees_per_group(
            scaling.n_rows, splitter.max_depth, self.task_rows
        )
        with in_blocks(examples, binning) as blocks_df:
            tree_groups = [
                materialize(
                    grow_trees(
                        blocks_df,
                        binning,
                        splitter,
                        roots[start : start + group_size],
                        start,
                        self.task_rows,
                    )
                )
                for start in range(0, self.n_trees, group_size)
            ]
        return ForestModel(
            encoding,
            reduce(DataFrame.union, tree_groups),
            binning,
            self.n_trees,
            target_scale,
        )

    def load(self, spark: SparkSession, folder: str, encoding: Encoding) -> ForestModel:
        return ForestModel.load(spark, folder, encoding)

    def kinship(self) -> RandomForest:
        """Return the grouping key for learners that can share a fit.

        A node's split depends only on its path, so a smaller forest can be obtained by pruning a larger one.
        """
        return replace(self, n_trees=0, max_depth=0, min_split=0)

    @classmethod
    def predict_for_kin(
        cls,
        learners: Sequence[RandomForest],
        train_df: DataFrame,
        test_df: DataFrame,
        encoding: Encoding,
    ) -> DataFrame:
        prunings = [
            Pruning(forest.n_trees, forest.max_depth, forest.min_split)
            for forest in learners
        ]
        tree_counts, depths, min_splits = zip(*prunings)
        max_depth = None if None in depths else max(depths)
        largest_forest = replace(
            learners[0],
            n_trees=max(tree_counts),
            max_depth=max_depth,
            min_split=min(min_splits),
        )
        return largest_forest.fit(train_df, encoding).predict_pruned(test_df, prunings)
