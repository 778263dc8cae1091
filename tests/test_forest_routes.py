"""Tests that leaf lookup gives the same result as full tree traversal."""

import numpy as np
import pytest

from forkprint.ml.forest.model import Pruning, _sum_leaf_values
from forkprint.ml.forest.nodes import traverse_tree
from forkprint.ml.forest.routes import Routes, distinct_rows
from tests.test_forest_growth import fit_synthetic_forest


@pytest.mark.parametrize("bin_type", ["u1", "u2"])
@pytest.mark.parametrize("pruning", [Pruning(2), Pruning(2, 3), Pruning(2, None, 90)])
def test_leaf_lookup_on_deduplicated_rows_matches_pruned_traversal(bin_type, pruning):
    trees, bins = fit_synthetic_forest(3000, None, 2)
    bins = np.tile(bins, (2, 1)).astype(bin_type)
    unique_bins, inverse_indices = distinct_rows(bins)
    assert len(unique_bins) == len(np.unique(bins, axis=0))
    for root in (0, 1):
        leaf_ids = Routes.of(trees, bins.dtype).leaves(unique_bins, root)
        expected = pruning.values(trees, traverse_tree(trees, bins, root), root)
        assert np.array_equal(
            pruning.cut_back(trees)[leaf_ids][inverse_indices], expected
        )


def test_batches_are_combined_into_one_leaf_lookup_per_tree(monkeypatch):
    trees, bins = fit_synthetic_forest(3000, 6, 2)
    row_counts, original_leaves = [], Routes.leaves
    monkeypatch.setattr(
        Routes,
        "leaves",
        lambda *args: row_counts.append(len(args[1])) or original_leaves(*args),
    )
    batches = iter(np.split(np.tile(bins, (2, 1)), 12))
    (sums,) = _sum_leaf_values(
        batches, Routes.of(trees, bins.dtype), [trees["value"]], range(2), [Pruning(2)]
    )
    assert row_counts == [len(np.unique(bins, axis=0))] * 2
    expected = sum(
        trees["value"][traverse_tree(trees, bins, root)[-1]].astype(float)
        for root in (0, 1)
    )
    assert np.array_equal(sums[:, 0], np.tile(expected, 2))


@pytest.mark.parametrize(
    "pruning", [Pruning(1), Pruning(1, 2), Pruning(1, 7), Pruning(1, None, 90)]
)
def test_subtree_leaf_lookup_matches_pruned_traversal(pruning):
    subtrees, bins = fit_synthetic_forest(3000, None, 2)
    subtrees["depth"] += 4
    roots = np.arange(len(bins)) % 2
    leaf_ids = Routes.of(subtrees, bins.dtype).leaves(bins, roots)
    expected = pruning.values(subtrees, traverse_tree(subtrees, bins, roots), 0)
    assert np.array_equal(pruning.cut_back(subtrees, 2)[leaf_ids], expected)
