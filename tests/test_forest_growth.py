"""Tests that dense histograms produce the same trees as sort-based splitting, with less work."""

import numpy as np
import pytest

from forkprint.ml.forest import growth, nodes
from forkprint.ml.forest.nodes import Splitter, leaves, traverse_tree

WIDTHS = [200, 60, 5]


def fit_synthetic_forest(
    n_rows: int, max_depth: int | None, n_trees: int = 1, feature_fraction: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit trees on synthetic data and return the tree nodes and the binned features."""
    rng = np.random.default_rng(3)
    bins = rng.integers([0, 0, 1], WIDTHS, (n_rows, 3)).astype("u1")
    targets = np.rint(
        1000
        * (np.sin(bins[:, 0] / 30) + (bins[:, 2] == 2) + rng.normal(0, 0.3, n_rows))
    )
    splitter = Splitter.for_columns(WIDTHS, 2, max_depth, 3).drawing(feature_fraction)
    roots = leaves(0, n_trees)
    weights = rng.integers(1, 4, n_rows).astype(float)
    roots["weight"] = roots["parent_weight"] = np.inf
    roots["lot"] = np.arange(n_trees) << 20
    return (
        splitter.finish(
            roots, rng.integers(n_trees, size=n_rows), bins, weights, targets
        ),
        bins,
    )


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_histogram_and_sort_based_splitting_produce_same_trees(monkeypatch, share):
    histogram_trees, bins = fit_synthetic_forest(20_000, None, 2, share)
    monkeypatch.setattr(nodes, "_DENSE_ROWS", len(bins) + 1)
    sort_based_trees, _ = fit_synthetic_forest(20_000, None, 2, share)
    assert len(histogram_trees) == len(sort_based_trees)
    for root in (0, 1):
        assert np.array_equal(
            *(
                trees["value"][traverse_tree(trees, bins, root)]
                for trees in (histogram_trees, sort_based_trees)
            )
        )


def test_histograms_scan_at_most_half_of_rows_per_level_below_root(monkeypatch):
    row_counts, original_cells = [], Splitter.cells
    monkeypatch.setattr(
        Splitter,
        "cells",
        lambda splitter, bins: row_counts.append(len(bins))
        or original_cells(splitter, bins),
    )
    monkeypatch.setattr(
        Splitter,
        "histogram",
        lambda *_: pytest.fail("The rows of a large node were sorted."),
    )
    fit_synthetic_forest(40_000, 3)
    assert 40_000 < sum(row_counts) <= 80_000


def test_rows_are_routed_only_to_selected_leaves():
    top_nodes, bins = fit_synthetic_forest(3000, 4, 3)
    is_selected = (top_nodes["low"] > top_nodes["high"]) & (
        np.arange(len(top_nodes)) % 3 == 0
    )
    expected = {}
    for root in range(3):
        leaf_ids = traverse_tree(top_nodes, bins, root)[-1]
        expected |= {
            leaf: (top_nodes["lot"][root], np.flatnonzero(leaf_ids == leaf).tolist())
            for leaf in set(leaf_ids[is_selected[leaf_ids]])
        }
    assignments = growth._route_to_leaves(top_nodes, is_selected, bins)
    assert {
        leaf: (seed, row_indices.tolist())
        for row_indices, seeds in assignments
        for leaf, seed in seeds.items()
    } == expected


@pytest.mark.parametrize(
    ("bin_type", "share", "min_leaf"), [("u1", 1.0, 1), ("u1", 0.4, 2), ("u2", 0.7, 5)]
)
def test_sort_based_splits_match_histogram_splits_for_small_nodes_including_ties(
    bin_type, share, min_leaf
):
    rng = np.random.default_rng(5)
    node_ids = np.sort(rng.geometric(0.03, 4000))
    seeds = np.arange(1000, dtype="u8")
    bins = rng.integers(0, WIDTHS, (len(node_ids), 3)).astype(bin_type)
    weights, targets = rng.integers(1, 4, (2, len(node_ids))).astype(float)
    splitter = Splitter.for_columns(WIDTHS, 2, None, min_leaf).drawing(share)
    keys = (node_ids * sum(WIDTHS) + splitter.cells(bins)).ravel()
    expected = splitter.best_splits(
        *nodes.sum_by_key(keys, np.tile(weights, 3), np.tile(weights * targets, 3)),
        seeds,
    )
    assert len(expected) > 50
    assert np.array_equal(
        splitter.sorted_splits(node_ids, bins, weights, targets, seeds), expected
    )
