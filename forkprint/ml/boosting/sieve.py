"""Match rows to the nodes of a shallow tree without traversing it, based on QuickScorer (Lucchese et al., 2015)."""

from itertools import batched
from typing import NamedTuple

import numpy as np

from forkprint.ml.binning import Binning

NO_NODE = 64


class BitmaskNodeMatcher(NamedTuple):
    """Matches rows to up to 64 disjoint nodes. ``masks`` has a bitmask of reachable nodes per split column and bin."""

    n_nodes: int
    masks: dict[int, np.ndarray]

    def places(self, columns: np.ndarray) -> np.ndarray:
        """Return the index of each row's matching node, or ``NO_NODE``, from column-major bin indices."""
        candidates = np.full(columns.shape[1], 2**self.n_nodes - 1, "u8")
        for column, mask in self.masks.items():
            candidates &= mask.take(columns[column], mode="wrap")
        return np.bitwise_count(candidates - np.uint64(1))


def sieves(
    tree: np.ndarray, selected_nodes: np.ndarray, binning: Binning
) -> list[BitmaskNodeMatcher]:
    """Build one matcher per batch of up to 64 ``selected_nodes``, preserving their order."""
    bin_masks = [np.ones((len(tree), width), bool) for width in binning.widths]
    for depth in range(tree["depth"].max()):
        parents = np.flatnonzero(
            (tree["depth"] == depth) & (tree["low"] <= tree["high"])
        )
        first_child = tree["outside"][parents]
        splits = tree[parents, None]
        for column, bin_mask in enumerate(bin_masks):
            bins = np.arange(bin_mask.shape[1], dtype="i2")
            is_split_column = splits["column"] == column
            in_range = (bins >= splits["low"]) & (bins <= splits["high"])
            bin_mask[first_child] = bin_mask[parents] & ~(is_split_column & in_range)
            bin_mask[first_child + 1] = bin_mask[parents] & ~(
                is_split_column & ~in_range
            )

    def build_matcher(nodes: tuple[int, ...]) -> BitmaskNodeMatcher:
        bits = 1 << np.arange(len(nodes), dtype="u8")
        columns = (bin_mask.take(nodes, axis=0) for bin_mask in bin_masks)
        return BitmaskNodeMatcher(
            len(nodes),
            {
                column: bits @ mask
                for column, mask in enumerate(columns)
                if not mask.all()
            },
        )

    return [build_matcher(nodes) for nodes in batched(selected_nodes, NO_NODE)]


class Steps(NamedTuple):
    """A scorer for one fitted tree, holding its leaf matchers (``sieves``) and the leaf ``values`` for each matcher."""

    sieves: list[BitmaskNodeMatcher]
    values: list[np.ndarray]

    @classmethod
    def of(cls, tree: np.ndarray, binning: Binning) -> "Steps":
        """Build a scorer from a tree's node array."""
        leaf_ids = np.flatnonzero(tree["low"] > tree["high"])
        values = [
            np.pad(batch, (0, NO_NODE + 1 - len(batch)))
            for batch in batched(tree["value"][leaf_ids], NO_NODE)
        ]
        return cls(sieves(tree, leaf_ids, binning), values)

    def taken(self, columns: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's prediction."""
        return sum(
            values.take(matcher.places(columns))
            for matcher, values in zip(self.sieves, self.values)
        )
