"""Exact DBSCAN without materializing neighbour lists.

In dense data the number of neighbour pairs is nearly quadratic, so clusters are found indirectly:

* a point is a core point if its k-th nearest neighbour is within the radius;
* core points in the same grid cell, whose diagonal is the radius, are connected without a distance check;
* each point then searches only regions that contain a lower cluster label than its own. A label is the
  minimum of random IDs, so large clusters tend to have low labels and most of their searches are pruned.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnull,
    lit,
    nullif,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from forkprint.operators.arrays import as_matrix, pairwise_distances
from forkprint.operators.components import (
    connected_components,
    local_connected_components,
    relabel,
)
from forkprint.operators.kdtree import KdTree
from forkprint.operators.neighbours import BLOCK_SITES, Tiling
from forkprint.operators.ordering import row_numbers
from forkprint.runtime import materialize

NOISE = -1

# Sentinel greater than every label, so searches from non-core sites are never pruned by label.
_UNLABELLED = 2**63 - 1
_ROUNDING_TOLERANCE = 1e-9


def dbscan(
    points: DataFrame,
    order_by: Sequence[str],
    tiling: Tiling,
    k_distances: DataFrame,
    radius: float,
) -> DataFrame:
    """Add ``point_type`` and ``cluster`` columns to the materialized ``points``.

    ``k_distances`` holds the materialized k-th neighbour distances of the tiling's sites and can be
    reused for any radius. Clusters are numbered from 0 by their first core point, sorted by ``order_by``.
    A border point is assigned to the lowest-numbered cluster among its core neighbours.
    """
    is_core = col("distance") <= radius
    core = _label_cores(tiling, k_distances.filter(is_core), radius)
    non_core = k_distances.filter(~is_core).select(
        "site", "point", "tile", lit(_UNLABELLED).alias("label")
    )
    edges = _find_neighbour_labels(tiling, core, non_core, radius)
    components = connected_components(edges.filter("from_core"))

    core_points = materialize(
        points.join(
            relabel(core, "label", components).select("point", "label"), "point"
        )
    )
    cluster_ids = _number_clusters(core_points, order_by)
    border_sites = (
        relabel(edges.filter("NOT from_core"), "target", components)
        .join(cluster_ids, col("target") == col("label"))
        .groupBy(col("source").alias("site"))
        .agg(F.min("cluster").alias("cluster"))
    )
    non_core_points = points.join(
        non_core.join(border_sites, "site", "left"), "point"
    ).select(
        *points.columns,
        when(isnull("cluster"), "noise").otherwise("border").alias("point_type"),
        coalesce("cluster", lit(NOISE)).alias("cluster"),
    )
    return non_core_points.union(
        core_points.join(cluster_ids, "label").select(
            *points.columns, lit("core"), "cluster"
        )
    )


def _label_cores(tiling: Tiling, core: DataFrame, radius: float) -> DataFrame:
    """Assign the same ``label`` to core sites that are transitively connected within tiles and grid cells."""
    cell_size = radius * (1 - _ROUNDING_TOLERANCE) / sqrt(size("point"))
    cell = transform("point", lambda coordinate: floor(coordinate / cell_size))
    with_cells = core.select("site", "point", "tile", cell.alias("cell"))
    schema = (
        "site bigint, point array<double>, tile int, cell array<bigint>, label bigint"
    )
    local_labels = materialize(
        tiling.per_tile(with_cells, lambda sites: _label_tile(sites, radius), schema)
    )
    # A cell has one label per tile that it overlaps, so this set is bounded by the number of tiles.
    labels_by_cell = local_labels.groupBy("cell").agg(
        collect_set("label").alias("labels")
    )
    edges = labels_by_cell.select(
        array_min("labels").alias("source"), explode("labels").alias("target")
    )
    return relabel(local_labels.drop("cell"), "label", connected_components(edges))


def _label_tile(sites: pa.Table, radius: float) -> pa.Table:
    """Label each core site with the minimum site ID in its connected component within the tile."""
    sites = sites.sort_by("site")
    points = as_matrix(sites["point"])
    indices = np.arange(len(sites))
    blocks = _CorePointBlocks(points, radius)
    _, first_in_cell, cell_ids = np.unique(
        as_matrix(sites["cell"]), axis=0, return_index=True, return_inverse=True
    )
    initial_targets = np.concatenate(
        [first_in_cell[cell_ids.ravel()], blocks.first_neighbours()]
    )
    labels = local_connected_components(
        len(sites), np.tile(indices, 2), initial_targets
    )
    remaining_edges = blocks.lower_labels_near(
        labels, queries=points, query_labels=labels, sources=labels
    )
    return sites.append_column(
        "label",
        sites["site"].take(
            local_connected_components(len(sites), *remaining_edges)[labels]
        ),
    )


def _find_neighbour_labels(
    tiling: Tiling, core: DataFrame, non_core: DataFrame, radius: float
) -> DataFrame:
    """Return edges from each ``source`` to the ``target`` labels within the radius.

    ``source`` is a core label if ``from_core`` is true, and a non-core site ID otherwise.
    """
    min_labels = dict(core.groupBy("tile").agg(F.min("label")).collect())
    queries = core.union(non_core).select(
        "site",
        "point",
        "label",
        coalesce(nullif("label", lit(_UNLABELLED)), "site").alias("source"),
        explode(tiling.tiles_in_reach(lit(radius), min_labels)).alias("tile"),
    )

    def find_edges(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_labels = tile_queries["label"].to_numpy()
        source, target = _CorePointBlocks(
            as_matrix(candidates["point"]), radius
        ).lower_labels_near(
            candidates["label"].to_numpy(),
            as_matrix(tile_queries["point"]),
            query_labels,
            tile_queries["source"].to_numpy(),
        )
        return pa.table(
            {
                "source": source,
                "target": target,
                "from_core": np.isin(source, query_labels),
            }
        )

    return materialize(
        tiling.visit(
            queries, core, find_edges, "source bigint, target bigint, from_core boolean"
        )
    )


def _number_clusters(core_points: DataFrame, order_by: Sequence[str]) -> DataFrame:
    first_points = core_points.groupBy("label").agg(
        F.min(struct(*order_by)).alias("first")
    )
    return materialize(
        row_numbers(first_points, ["first"], "number").select(
            "label", (col("number") - 1).alias("cluster")
        )
    )


class _CorePointBlocks:
    """Spatial index over one tile's core points, in blocks small enough for brute-force comparison."""

    def __init__(self, points: np.ndarray, radius: float):
        self.points = points
        self.radius = radius
        self.tree = KdTree(points, BLOCK_SITES)

    def first_neighbours(self) -> np.ndarray:
        """Return the index of each point's first neighbour within the radius, searching only its own block."""
        neighbours = np.arange(len(self.points))
        for indices in self.tree.members.values():
            neighbours[indices] = indices[
                (
                    pairwise_distances(self.points[indices], self.points[indices])
                    <= self.radius
                ).argmax(axis=1)
            ]
        return neighbours

    def lower_labels_near(
        self,
        labels: np.ndarray,
        queries: np.ndarray,
        query_labels: np.ndarray,
        sources: np.ndarray,
    ) -> np.ndarray:
        """Return distinct edges from each query's source to the ``labels`` within the radius that are below its own."""
        min_labels = self.tree.lowest_labels(
            {leaf: labels[indices].min() for leaf, indices in self.tree.members.items()}
        )
        edges: set[tuple[int, int]] = set()
        for leaf, indices in self.tree.in_reach(
            queries, np.full(len(queries), self.radius), query_labels, min_labels
        ):
            members = self.tree.members[leaf]
            members = members[labels[members].argsort()]
            leaf_labels, starts = np.unique(labels[members], return_index=True)
            in_radius = np.logical_or.reduceat(
                pairwise_distances(queries[indices], self.points[members])
                <= self.radius,
                starts,
                axis=1,
            )
            query_idx, label_idx = np.nonzero(
                in_radius & (leaf_labels < query_labels[indices, None])
            )
            edges.update(
                zip(
                    sources[indices[query_idx]].tolist(),
                    leaf_labels[label_idx].tolist(),
                )
            )
        return np.array(list(edges), "i8").reshape(-1, 2).T
