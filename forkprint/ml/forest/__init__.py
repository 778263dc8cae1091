"""A random forest of deep regression trees, based on PLANET (Panda, Herbach, Basu and Bayardo, 2009).

MLlib shuffles one full histogram per node and partition. Deep trees consist almost entirely of tiny
nodes, so that costs far more than shuffling their rows. Here only each tree's large nodes, its *top
tree*, are split using histograms that Spark aggregates across partitions. The rows of each smaller
node are then shuffled once to a task that builds its subtree, along with those of other trees that
share the node. Every row is used, each task holds a bounded share of the rows, and the subtrees stay
in a table on shared storage. Trees are trained in *tree groups*, sized so that their combined top
trees are small enough to broadcast.

Bootstrap weights and feature sampling are hash-based, and targets are summed as whole numbers, so
training is deterministic regardless of row order, partitioning or task retries.
"""

from forkprint.ml.forest.learner import RandomForest
from forkprint.ml.forest.model import ForestModel

__all__ = ["ForestModel", "RandomForest"]
