"""Test collision-counting nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from forkprint.llm import queries
from forkprint.llm.collision_index import CollisionIndex, CollisionSettings
from forkprint.llm.nearest import (
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from tests.support import collect_sorted_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
VECTOR_DISTRIBUTIONS = {
    "round": lambda rng: rng.normal(size=(6000, 64)),
    "uneven lengths": lambda rng: rng.normal(size=(6000, 32))
    * rng.lognormal(0, 1, (6000, 1)),
    "clusters": lambda rng: rng.normal(size=(12, 48))[rng.integers(12, size=6000)]
    + rng.normal(0, 0.2, (6000, 48)),
    "positive": lambda rng: rng.uniform(size=(6000, 64)),
    "wide": lambda rng: rng.normal(size=(3000, 384)),
    "flat": lambda rng: rng.normal(size=(6000, 3)),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_search_has_high_recall_and_exact_scores(spark, shape):
    points = VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(1))
    vectors = table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            vectors, vectors.filter("vec_id < 50"), 10, shard_size=4000
        )
    )
    scores = points[:50] @ points.T
    np.fill_diagonal(scores, -np.inf)
    exact_top_k = np.argsort(-scores)[:, :10]
    assert [row[:2] for row in neighbours] == [
        (query, rank) for query in range(50) for rank in range(1, 11)
    ]
    assert all(
        math.isclose(score, scores[query, vec_id], rel_tol=1e-12)
        for query, _, vec_id, score in neighbours
    )
    assert (
        np.mean([vec_id in exact_top_k[query] for query, _, vec_id, _ in neighbours])
        >= 0.9
    )


def test_search_verifies_small_fraction_of_vectors():
    points = np.random.default_rng(0).normal(size=(8000, 64))
    index = CollisionIndex(points, CollisionSettings())
    candidates = [
        index.search(query / np.linalg.norm(query), np.full(10, -np.inf))[0]
        for query in points[:20]
    ]
    assert np.mean([len(rows) for rows in candidates]) < 0.2 * len(points)


def test_breaks_ties_by_smallest_id_across_shards(spark):
    vectors = table(spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(900)])
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, shard_size=400
    )
    assert [row[2] for row in collect_sorted_rows(neighbours)] == [0, 2, 3]


def test_handles_edge_case_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 5.0]),
        (3, [1e-200, 0.0]),
        (4, [1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_embeddings, 5)
    vectors = table(
        spark, f"{VECTORS_SCHEMA}, score int, shard int", [(*row, 1, 2) for row in rows]
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (2, 3)"), 20)
    ) == [
        (1, 1, 3, 1e-200),
        (1, 2, 2, -1.0),
    ]
    assert find_nearest_neighbours(vectors.limit(0), vectors, 20).collect() == []


def test_query_has_high_recall_on_sample_embeddings(spark, medium_dir):
    vectors = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    exact = find_exact_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)
    approximate = queries.embedding_neighbours(spark, medium_dir)
    assert approximate.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        approximate.count()
        == exact.count()
        == 20 * vectors.filter("vec_id % 20 = 0").count()
    )
    assert compute_recall(approximate, exact) >= 0.9
