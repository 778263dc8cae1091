"""Tests that compare neighbour search, connected components and DBSCAN with brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkprint.operators.components import connected_components
from forkprint.operators.dbscan import dbscan
from forkprint.operators.neighbours import (
    Tiling,
    _smallest_distances,
    kth_neighbour_distances,
)
from forkprint.runtime import materialize
from tests import brute_force
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    """Generate two dense clusters, a long thin chain, uniform noise and one point duplicated in a third of the rows."""
    rng = np.random.default_rng(3)
    chain = np.linspace(0, 1, 300)[:, None] * [12, 0, 3] + [0, 6, 0]
    point_groups = [
        rng.normal(0, 0.5, (500, 3)),
        rng.normal(2.5, 0.3, (300, 3)),
        chain,
        rng.uniform(-4, 8, (300, 3)),
    ]
    return rng.permutation(
        np.vstack([*point_groups, np.full((700, 3), -2.0), np.full((4, 3), 30.0)])
    )


@pytest.fixture(scope="module")
def searched(spark, cloud):
    points = materialize(
        table(spark, "id long, point array<double>", enumerate(cloud.tolist()))
    )
    tiling = Tiling.of(points, tile_sites=150, sample_sites=500)
    return points, tiling, materialize(kth_neighbour_distances(tiling, 5))


def test_tile_size_is_bounded_with_duplicate_points_and_small_sample(searched):
    _, tiling, _ = searched
    assert tiling.sites.groupBy("tile").count().agg(F.max("count")).first()[0] <= 150


def test_fifth_neighbour_distances_match_brute_force(cloud, searched):
    points, _, k_distances = searched
    actual = [
        distance
        for _, distance in collect_sorted_rows(
            points.join(k_distances, "point").select("id", "distance")
        )
    ]
    assert actual == pytest.approx(
        np.sort(brute_force.pairwise_distances(cloud))[:, 4], abs=1e-12
    )


@pytest.mark.parametrize("radius", [0.1, 0.3, 1.5])
def test_dbscan_matches_brute_force(cloud, searched, radius):
    points, tiling, k_distances = searched
    assignments = collect_sorted_rows(
        dbscan(points, ["id"], tiling, k_distances, radius).drop("point")
    )
    assert [row[1:] for row in assignments] == brute_force.dbscan(cloud, radius)


@pytest.mark.parametrize("max_task_edges", [10_000, 150])
def test_connected_components_of_chain_star_and_pair_graphs(spark, max_task_edges):
    chain = np.random.default_rng(4).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (-1, -2),
        (-2, -1),
        (-7, -8),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([999, *range(500, 600)], 500)
        | {-1: -2, -2: -2, -7: -8, -8: -8}
    )
    components_df = connected_components(
        table(spark, "source long, target long", edges), max_task_edges
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_tile_distances_are_returned_as_single_arrow_array():
    tile_points = pa.table({"point": [[0.0], [3.0]], "copies": [1, 1]})
    nearest_distances = _smallest_distances(np.array([[1.0], [3.0]]), tile_points, 3)
    assert [sorted(distances) for distances in nearest_distances.to_pylist()] == [
        [1, 2, np.inf],
        [0, 3, np.inf],
    ]
