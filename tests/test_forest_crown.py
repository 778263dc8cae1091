"""Tests for histogram subtraction in the top tree levels, where only the lower-weight sibling is aggregated."""

import numpy as np

from forkprint.ml.forest import growth
from forkprint.ml.forest.nodes import Splitter, sum_by_key, traverse_tree
from tests.test_forest_growth import WIDTHS, fit_synthetic_forest


def test_larger_sibling_histogram_equals_parent_minus_smaller_sibling():
    top_nodes, bins = fit_synthetic_forest(3000, 3)
    is_large = (top_nodes["depth"] == 3) & (top_nodes["weight"] > 500)
    level = growth._Level.of(top_nodes, is_large)
    assert (
        top_nodes["weight"][level.counted].sum()
        <= top_nodes["weight"][top_nodes["depth"] == 1].sum() / 2
    )

    def build_histograms(node_ids: np.ndarray, node_mask: np.ndarray) -> tuple:
        keys = (
            node_ids * sum(WIDTHS) + Splitter.for_columns(WIDTHS, 2, 3, 3).cells(bins)
        )[:, node_mask[node_ids]].ravel()
        return sum_by_key(
            keys,
            np.ones(len(keys)),
            np.tile(np.flatnonzero(node_mask[node_ids]), 3).astype(float),
        )

    *_, parent_ids, child_ids = traverse_tree(top_nodes, bins, 0)
    input_histograms = zip(
        build_histograms(parent_ids, top_nodes["depth"] == 2),
        build_histograms(child_ids, level.counted),
    )
    derived_histograms = level.histograms(
        *map(np.concatenate, input_histograms), sum(WIDTHS)
    )
    assert np.array_equal(derived_histograms, build_histograms(child_ids, is_large))
