"""Deterministic sampling based on key hashes, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from forkprint.operators.ordering import top_n
from forkprint.runtime import materialize

_OVERSAMPLING = 2


def lot(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *keys), 11) / float(2**53)


def uniform_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample the ``size`` distinct keys with the lowest hash values, numbered in the ``draw`` column.

    Rows with the same key must be exact duplicates. An approximate distinct count sets the hash
    threshold, so only about twice the sample size is shuffled. If the count is overestimated, the
    threshold is raised until enough rows pass the filter.
    """
    key_hash = lot(keys, seed, "sample")
    n_keys = df.agg(approx_count_distinct(key_hash)).first()[0]
    threshold = _OVERSAMPLING * size / max(n_keys, 1)
    while True:
        candidates = materialize(df.filter(key_hash < threshold).distinct())
        if threshold >= 1 or candidates.count() >= size:
            return top_n(candidates, size, [key_hash, *keys], "draw")
        threshold *= _OVERSAMPLING
