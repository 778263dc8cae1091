"""Approximate maximum inner product search using LSH collision counting.

Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard, searches it for one
block of queries and returns ``k`` rows per query, so task memory is bounded and duplicate vectors do not cause skew.
Nothing is broadcast, and every vector is indexed.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from forkprint.llm.collision_index import (
    CollisionIndex,
    CollisionSettings,
    stable_l2_norms,
)
from forkprint.llm.frames import group_by_bucket, compute_num_partitions, stage
from forkprint.operators.arrays import as_matrix

SHARD_SIZE = 16_384
QUERY_BLOCK_SIZE = 16_384

# Smaller blocks increase parallelism, but below this size building the index would dominate task time.
_MIN_BLOCK_SIZE = 512
_TIE_TOLERANCE = 1e-12
# Takes a shard's vectors, a block's queries, k and the number of shards; yields candidate row indices per query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, int, int], Iterator[np.ndarray]]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CollisionSettings = CollisionSettings(),
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the approximate top ``k`` vectors for each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact inner product
    in double precision, with ties broken by the smaller id. A query never matches its own id or a vector of a
    different dimension. Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite value. Duplicate ids are deduplicated by keeping the lexicographically greatest vector.
    """
    return _search(
        vectors, queries, k, shard_size, partial(_find_collision_candidates, settings)
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Run the brute-force equivalent of ``find_nearest_neighbours``, as ground truth for measuring recall."""
    return _search(
        vectors,
        queries,
        k,
        shard_size,
        lambda shard, block, *_: (np.arange(len(shard)) for _ in block),
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    n_exact = (exact := stage(exact)).count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left_semi").count() / n_exact
        if n_exact
        else 1.0
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid = rows.filter(is_valid & col("vec_id").isNotNull())
    return stage(
        valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.max("embedding").alias("embedding")
        )
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int,
    find_candidates: _CandidateGenerator,
) -> DataFrame:
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / shard_size))
    n_queries = max(1, queries.count())
    n_searches = compute_num_partitions(
        vectors.sparkSession, n_shards * n_queries, QUERY_BLOCK_SIZE
    )
    counts = {
        "shard": n_shards,
        "block": math.ceil(min(n_searches / n_shards, n_queries / _MIN_BLOCK_SIZE)),
    }

    def group_by_task(rows: DataFrame, hash_col: str, fanout_col: str) -> GroupedData:
        key_cols = {
            hash_col: pmod(F.hash("vec_id"), counts[hash_col]),
            "n_dimensions": size("embedding"),
        }
        replicated = rows.withColumns(key_cols).withColumn(
            fanout_col, explode(sequence(lit(0), lit(counts[fanout_col] - 1)))
        )
        task = (col("shard").cast("long") * counts["block"] + col("block")) % (1 << 31)
        keys = ("task", "shard", "block", "n_dimensions")
        return group_by_bucket(
            replicated.withColumn("task", task.cast("int")),
            n_shards * counts["block"],
            *keys,
        )

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, n_shards, find_candidates)

    cogrouped = group_by_task(vectors, "shard", "block").cogroup(
        group_by_task(queries, "block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        search_group, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    n_shards: int,
    find_candidates: _CandidateGenerator,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        vectors, queries = (
            as_matrix(table["embedding"]).astype(float) for table in (shard, block)
        )
        ids = shard["vec_id"].to_numpy()
        candidates = find_candidates(vectors, queries, k, n_shards)
        for query_id, query, rows in zip(
            block["vec_id"].to_pylist(), queries, candidates
        ):
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, this gives identical vectors the same score regardless of row position.
            scores = (vectors[rows] * query).sum(axis=1)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _find_collision_candidates(
    settings: CollisionSettings,
    vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
    n_shards: int,
) -> Iterator[np.ndarray]:
    """Yield the candidate row indices for each query.

    Vectors are indexed in bands of similar norm, because scaling by a much larger norm would make them
    indistinguishable. Bands are searched in descending norm order, so those that cannot reach the top scores are
    pruned. The search depth is the shard's expected share of the top ``k`` plus three standard deviations, plus one
    for the query itself.
    """
    depth = min(k, math.ceil(k / n_shards + 3 * math.sqrt(k / n_shards))) + 1
    norms = stable_l2_norms(vectors)
    band_ids = np.floor(np.log2(norms.max()) - np.log2(norms))
    bands = [np.flatnonzero(band_ids == band_id) for band_id in np.unique(band_ids)]
    indexes = [CollisionIndex(vectors[band], settings) for band in bands]
    for query in queries / stable_l2_norms(queries)[:, None]:
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        top_scores = np.full(k + 1, -np.inf)
        for band, index in zip(bands, indexes):
            band_rows, band_scores = index.search(query, top_scores[-depth:])
            rows = np.concatenate([rows, band[band_rows]])
            scores = np.concatenate([scores, band_scores])
            top_scores = np.sort(np.concatenate([top_scores, band_scores]))[
                -len(top_scores) :
            ]
        yield rows[scores + _TIE_TOLERANCE * norms[rows] >= top_scores[0]]
