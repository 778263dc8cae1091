"""Gradient-boosted regression trees, trained on histograms that Spark aggregates over all rows.

Training scans the data once per level of every tree, so the cost of a pass dominates runtime. Rows are cached on the
executors as blocks of bin indices and residuals, a few bytes each. For each pair of sibling nodes, only the histogram
of the smaller one is computed from the data.

As in the random forest, sampling is hash-based and residuals are integers, so the same rows produce the same trees
regardless of order or partitioning.
"""
