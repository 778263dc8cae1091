"""Exact nearest-neighbour search using a tiled spatial join.

Identical points are deduplicated into one *site*, and space is partitioned into *tiles* with similar
site counts. Each site is compared with its own tile and replicated only to tiles within its search
radius. Pairs are never materialized, and neither dense regions nor duplicates cause task skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from forkprint.operators.arrays import as_lists, as_matrix, pairwise_distances
from forkprint.operators.kdtree import KdTree
from forkprint.operators.sampling import lot
from forkprint.runtime import materialize

TILE_SITES = 200_000
BLOCK_SITES = 128
SAMPLE_SITES = 2_000_000

_SAMPLES_PER_TILE = 64


@dataclass(frozen=True)
class Tiling:
    """A spatial partitioning of the materialized ``sites``.

    Each site has a ``point``, a unique random ``site`` ID, an occurrence count (``copies``) and a ``tile``.
    """

    sites: DataFrame
    tree: KdTree
    tile_sites: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        tile_sites: int = TILE_SITES,
        sample_sites: int = SAMPLE_SITES,
    ) -> "Tiling":
        """Partition the array column ``point`` into tiles of at most ``tile_sites`` sites.

        Boundaries are estimated from a sample of up to about ``sample_sites`` sites. Tile sizes are then
        checked, and oversized tiles are resampled and split again.
        """
        point_counts = points.groupBy("point").agg(count("*").alias("copies"))
        # Hashing a single 64-bit integer is a bijection, so the IDs stay unique while their order is randomized.
        sites = materialize(
            point_counts.withColumn("site", xxhash64(monotonically_increasing_id()))
        )
        n_sites, n_dimensions = sites.agg(count("*"), F.max(size("point"))).first()
        tree = KdTree(np.empty((0, n_dimensions or 0)), 1)
        target_size = max(
            1,
            min(
                tile_sites * 2 // 3,
                n_sites // points.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        samples_per_tile = min(_SAMPLES_PER_TILE, target_size)
        oversized = {0: n_sites} if n_sites else {}
        while oversized:
            fraction = min(
                samples_per_tile / target_size, sample_sites / sum(oversized.values())
            )
            sampled = _with_tile(
                sites.filter(lot(["point"], len(tree.boxes), "tiles") < fraction), tree
            )
            tree.subdivide(
                as_matrix(
                    sampled.filter(col("tile").isin(*oversized)).toArrow()["point"]
                ),
                samples_per_tile,
            )
            sizes = (
                _with_tile(sites, tree)
                .groupBy("tile")
                .count()
                .filter(col("count") > tile_sites)
            )
            # Limit the tiles per iteration so that the sample has enough points to split each one.
            oversized = (
                dict(sizes.take(1 + sample_sites // (4 * samples_per_tile)))
                if n_sites > tile_sites
                else {}
            )
        return cls(_with_tile(sites, tree), tree, tile_sites)

    def per_tile(
        self, sites: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to ``sites`` grouped by tile, using one task per tile."""
        return (
            sites.repartitionById(len(self.tree.boxes), "tile")
            .groupBy("tile")
            .applyInArrow(func, schema)
        )

    def tiles_in_reach(
        self, radius: Column, min_label_by_tile: dict[int, int] | None = None
    ) -> Column:
        """Return an array column of the tiles within ``radius`` of each row's ``point``.

        If ``min_label_by_tile`` is given, include only tiles containing a label lower than the row's ``label``.
        """
        tree = self.tree
        min_labels = (
            None if min_label_by_tile is None else tree.lowest_labels(min_label_by_tile)
        )

        @arrow_udf(ArrayType(IntegerType()))
        def find_tiles(points: pa.Array, radii: pa.Array, labels: pa.Array) -> pa.Array:
            tile_ids: list[list[int]] = [[] for _ in range(len(points))]
            query_labels = None if min_labels is None else labels.to_numpy()
            for tile, indices in tree.in_reach(
                as_matrix(points), radii.to_numpy(), query_labels, min_labels
            ):
                for i in indices.tolist():
                    tile_ids[i].append(tile)
            return pa.array(tile_ids, pa.list_(pa.int32()))

        return find_tiles(
            "point", radius.cast("double"), lit(0) if min_labels is None else "label"
        )

    def visit(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``queries`` and ``candidates`` by ``tile`` and apply ``func``, salting tiles with many queries."""
        queries = materialize(queries)
        salt_counts = materialize(
            queries.groupBy("tile").agg(
                ceil(count("*") / self.tile_sites).alias("n_shifts")
            )
        )

        def group_by_salted_tile(df: DataFrame, salt: Column):
            salted = df.join(salt_counts, "tile").select(
                *df.columns, salt.alias("shift")
            )
            return salted.repartition(len(self.tree.members), "tile", "shift").groupBy(
                "tile", "shift"
            )

        query_groups = group_by_salted_tile(queries, pmod("site", "n_shifts"))
        candidate_groups = group_by_salted_tile(
            candidates, explode(sequence(lit(0), col("n_shifts") - 1))
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(func, schema)


def _with_tile(sites: DataFrame, tree: KdTree) -> DataFrame:
    @arrow_udf(IntegerType())
    def locate_tile(points: pa.Array) -> pa.Array:
        return pa.array(tree.locate(as_matrix(points)))

    return sites.withColumn("tile", locate_tile("point"))


def _smallest_distances(queries: np.ndarray, sites: pa.Table, k: int) -> pa.ListArray:
    """Return each query's ``k`` smallest distances to the points in ``sites``, unsorted and padded with infinity."""
    points = as_matrix(sites["point"]).repeat(
        np.minimum(sites["copies"].to_numpy(), k), axis=0
    )
    tree = KdTree(points, BLOCK_SITES)
    smallest = np.full((len(queries), k), np.inf)

    def search_leaf(leaf: int, indices: np.ndarray) -> None:
        distances = np.hstack(
            [
                smallest[indices],
                pairwise_distances(queries[indices], points[tree.members[leaf]]),
            ]
        )
        smallest[indices] = np.partition(distances, k - 1, axis=1)[:, :k]

    leaf_ids = tree.locate(queries)
    for leaf, indices in tree.in_reach(queries, np.zeros(len(queries))):
        search_leaf(leaf, indices[leaf_ids[indices] == leaf])
    for leaf, indices in tree.in_reach(queries, smallest.max(axis=1)):
        search_leaf(leaf, indices[leaf_ids[indices] != leaf])
    return as_lists(smallest)


def kth_neighbour_distances(tiling: Tiling, k: int) -> DataFrame:
    """Return each site's ``distance`` to its k-th nearest point, counting the site itself and its duplicates.

    The distance within the site's own tile is an upper bound that determines which other tiles to search.
    The distance is infinite if there are fewer than ``k`` points.
    """

    def search_local_tile(sites: pa.Table) -> pa.Table:
        nearest = _smallest_distances(as_matrix(sites["point"]), sites, k)
        return sites.select(["site", "point", "tile"]).append_column("nearest", nearest)

    def search_other_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        nearest = _smallest_distances(as_matrix(tile_queries["point"]), candidates, k)
        return tile_queries.select(["site"]).append_column("nearest", nearest)

    schema = "site bigint, point array<double>, tile int, nearest array<double>"
    local_distances = materialize(
        tiling.per_tile(tiling.sites, search_local_tile, schema)
    )
    other_tiles = array_remove(tiling.tiles_in_reach(array_max("nearest")), col("tile"))
    queries = local_distances.select(
        "site", "point", explode(other_tiles).alias("tile")
    )
    cross_tile_distances = (
        tiling.visit(
            queries,
            tiling.sites,
            search_other_tile,
            "site bigint, nearest array<double>",
        )
        .groupBy("site")
        .agg(flatten(collect_list("nearest")).alias("foreign"))
    )
    sorted_distances = sort_array(concat("nearest", coalesce("foreign", array())))
    return local_distances.join(cross_tile_distances, "site", "left").select(
        "site", "point", "tile", sorted_distances[k - 1].alias("distance")
    )
