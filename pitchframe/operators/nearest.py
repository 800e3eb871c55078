"""An exact k-nearest-neighbour join between two large tables of low-dimensional points.

A k-d tree, built from a bounded sample, partitions the candidates into large cells, each covered by
the bounding boxes of its subpartitions. A query first searches the nearest cell to get an upper
bound on its neighbour distances. It then searches only the other cells with a box inside that
radius, and returns only candidates within it (based on Lu et al., "Efficient processing of k
nearest neighbor joins using MapReduce", 2012). Oversized cells are searched in tiles of bounded
size. Results are shuffled and merged only for queries that searched multiple tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.operators.boxes import BoundingBoxTree, euclidean_distances
from pitchframe.sources.workspace import Workspace

# Distances that are equal to this many decimal places count as ties.
TIE_DECIMALS = 9

_CELL_POINTS = 16_384
# Number of tree levels below a cell, which split it into subpartitions with their own boxes.
_PARTITION_LEVELS = 6
_SAMPLES_PER_PARTITION = 16
# Limits the size of the sample, the tree, the bounding boxes and the broadcast table of cell sizes.
_MAX_TREE_DEPTH = 17
_TILE_SIDE = 32_768
_LEAF_SIZE = 32


@dataclass(frozen=True)
class _KDTree:
    """A k-d tree: node ``n`` routes to ``2 * n + 1`` above ``cuts[n]``, otherwise to ``2 * n``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    scales: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, scales: np.ndarray) -> _KDTree:
        """Build the tree by splitting each node's sample at the median of its widest axis."""
        axes = np.zeros(1 << depth, int)
        cuts = np.zeros(1 << depth)
        pending = {1: sample}
        for node in range(1, 1 << depth):
            if len(points := pending.pop(node)):
                axes[node] = (np.ptp(points, axis=0) / scales).argmax()
                values = np.sort(points[:, axes[node]])
                # Splitting at the maximum value would leave the right child empty.
                split_idx = min(
                    len(values) // 2, np.searchsorted(values, values[-1]) - 1
                )
                cuts[node] = values[max(split_idx, 0)]
            is_above = points[:, axes[node]] > cuts[node]
            pending |= {2 * node: points[~is_above], 2 * node + 1: points[is_above]}
        return cls(depth, axes, cuts, scales)

    def part(self) -> Column:
        """Return the zero-based index of the leaf that contains each row's ``point``."""

        @F.arrow_udf("bigint")
        def find_leaf(point_lists: pa.Array) -> pa.Array:
            points = _to_matrix(point_lists, len(self.scales))
            rows = np.arange(len(points))
            nodes = np.ones(len(points), int)
            for _ in range(self.depth):
                nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
            return pa.array(nodes - (1 << self.depth))

        return find_leaf("point")


@dataclass(frozen=True)
class _CandidateBounds:
    """Candidate bounding boxes. ``cells[n]`` is the cell of box ``n``, or -1 if it spans several.

    With split planes alone, the outer cells would be unbounded and distant queries could not
    prune them.
    """

    boxes: BoundingBoxTree
    cells: np.ndarray

    @classmethod
    def measure(
        cls, points: DataFrame, tree: _KDTree, partition_levels: int
    ) -> _CandidateBounds:
        """Compute the bounding box of the points in each ``part``."""
        axes = [F.col("point")[axis] for axis in range(len(tree.scales))]
        min_max = F.array(*map(F.min, axes), *map(F.max, axes)).alias("ends")
        extents = points.groupBy("part").agg(min_max).toArrow()
        corners = np.full((2 * len(axes), 1 << tree.depth), np.nan)
        corners[:, extents["part"].to_numpy()] = _to_matrix(
            extents["ends"], len(corners)
        ).T
        cells = np.full(2 << tree.depth, -1)
        for level in range(partition_levels + 1):
            first_node = 1 << (tree.depth - partition_levels + level)
            cells[first_node : 2 * first_node] = np.arange(first_node) >> level
        return cls(BoundingBoxTree.around(*np.split(corners, 2), tree.scales), cells)

    def nearest_cell(self) -> Column:
        """Return the cell with the bounding box nearest to each row's ``point``."""

        @F.arrow_udf("bigint")
        def find_cell(point_lists: pa.Array) -> pa.Array:
            points = _to_axis_major(point_lists, len(self.boxes.scales))
            cells = np.zeros(len(point_lists), int)
            radii = np.full(len(point_lists), np.inf)
            for rows, leaves, distances in self.boxes.walk(points, radii):
                cells[rows], radii[rows] = self.cells[leaves], np.nextafter(
                    distances, -1
                )
            return pa.array(cells)

        return find_cell("point")

    def other_cells(
        self, points: np.ndarray, initial_cells: np.ndarray, radii: np.ndarray
    ) -> pa.Array:
        """List the cells with a box within each point's radius, excluding its initial cell."""
        last_cells = initial_cells.copy()
        visits = [np.empty((2, 0), int)]

        def is_unvisited(rows: np.ndarray, boxes: np.ndarray) -> np.ndarray:
            return (self.cells[boxes] != initial_cells[rows]) & (
                self.cells[boxes] != last_cells[rows]
            )

        for rows, leaves, _ in self.boxes.walk(points, radii, is_unvisited):
            last_cells[rows] = self.cells[leaves]
            visits.append(np.vstack([rows, last_cells[rows]]))
        rows, cells = np.hstack(visits)
        return _lists(
            np.bincount(rows, minlength=len(initial_cells)),
            pa.array(cells[rows.argsort()]),
        )


def knn_join(
    queries: DataFrame, candidates: DataFrame, scales: Sequence[float], k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query, or all of them if there are fewer.

    Both inputs have a ``point``, an array of finite doubles. Queries have a unique integer
    ``query_id``, and candidates have a ``candidate`` struct whose sort order breaks ties.
    Coordinate differences are divided by ``scales``. The output columns are ``query_id``, a
    one-based ``rank``, the Euclidean ``distance`` and ``candidate``.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    scales = np.array(scales, float)
    with Workspace(queries.sparkSession, "nearest") as workspace:
        # Of the candidates with identical coordinates, only the first k can be in any result.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("point").orderBy("candidate")
        )
        ranked = candidates.select("point", "candidate", duplicate_rank.alias("rank"))
        points = workspace.store(ranked.filter(F.col("rank") <= k).drop("rank"))
        count = points.count()
        cell_levels = min((count // _CELL_POINTS).bit_length(), _MAX_TREE_DEPTH)
        partition_levels = min(_PARTITION_LEVELS, _MAX_TREE_DEPTH - cell_levels)
        tree = _build_kd_tree(points, count, cell_levels + partition_levels, scales)
        points = workspace.store(points.withColumn("part", tree.part()))
        bounds = _CandidateBounds.measure(points, tree, partition_levels)
        points = points.withColumn("cell", F.shiftright("part", partition_levels)).drop(
            "part"
        )

        initial_cols = {"cell": bounds.nearest_cell(), "radius": F.lit(np.inf)}
        queries = workspace.store(
            queries.select("query_id", "point").withColumns(initial_cols)
        )
        first_pass = workspace.store(_search(queries, points, scales, k, bounds))

        # The radius from any single tile of the first cell is an upper bound for all k neighbours.
        bounded_queries = first_pass.filter(F.col("column") == 0)
        replicated_queries = bounded_queries.select(
            "query_id", "point", "radius", F.explode("others").alias("cell")
        )
        second_pass = _search(replicated_queries, points, scales, k)

        # If query IDs are not unique, results that share an ID are ranked together.
        ids_are_unique = (
            queries.groupBy("query_id").count().filter(F.col("count") > 1).isEmpty()
        )
        is_final = (
            F.lit(ids_are_unique) & (F.col("columns") == 1) & (F.size("others") == 0)
        )
        partial_results = first_pass.filter(~is_final).drop("others").union(second_pass)
        return workspace.keep(
            _rank_top_k(partial_results, k).union(
                _explode_neighbours(first_pass.filter(is_final))
            )
        )


def _to_matrix(point_lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pa.chunked_array(point_lists).combine_chunks().flatten()).reshape(
        -1, dimensions
    )


def _to_axis_major(
    point_lists: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    return np.ascontiguousarray(_to_matrix(point_lists, dimensions).T)


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, lengths.cumsum()), pa.int32()), values
    )


def _build_kd_tree(
    points: DataFrame, count: int, depth: int, scales: np.ndarray
) -> _KDTree:
    fraction = min(1.0, (_SAMPLES_PER_PARTITION << depth) / max(count, 1))
    sample = points.select("point").sample(fraction, seed=0).toArrow()["point"]
    return _KDTree.grow(_to_matrix(sample, len(scales)), depth, scales)


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    # Explode before repartitioning: flat rows shuffle fewer bytes than arrays.
    pairs = found.select("query_id", F.inline("neighbours")).repartition("query_id")
    rounded = F.rint(F.col("distance") * 10.0**TIE_DECIMALS) / 10.0**TIE_DECIMALS
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(rounded, "candidate")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)


def _explode_neighbours(found: DataFrame) -> DataFrame:
    """Like ``_rank_top_k`` without a shuffle, for queries with a single ``neighbours`` array."""
    pairs = found.select(
        "query_id", F.posexplode("neighbours").alias("place", "neighbour")
    )
    return pairs.select("query_id", "neighbour.*", (F.col("place") + 1).alias("rank"))


def _search(
    queries: DataFrame,
    points: DataFrame,
    scales: np.ndarray,
    k: int,
    bounds: _CandidateBounds | None = None,
) -> DataFrame:
    """Find the ``k`` nearest within ``radius``, as one row per query and tile of its ``cell``.

    If ``k`` ``neighbours`` are found, the radius shrinks to the farthest of them. If ``bounds`` is
    given, the ``others`` column lists the other cells that are still within that radius.
    """

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.take(
            candidate_table["place"].to_numpy().argsort()
        )
        query_points, candidate_points = (
            _to_axis_major(table["point"], len(scales))
            for table in (query_table, candidate_table)
        )
        radii = query_table["radius"].to_numpy().copy()
        indices, distances = _find_k_nearest(
            query_points, candidate_points, radii, scales, k
        )
        found = indices < len(candidate_table)
        matched = candidate_table["candidate"].combine_chunks().take(indices[found])
        neighbours = pa.StructArray.from_arrays(
            [matched, distances[found]], ["candidate", "distance"]
        )
        result = query_table.select(passthrough_cols).append_column(
            "radius", pa.array(radii)
        )
        result = result.append_column(
            "neighbours", _lists(found.sum(axis=1), neighbours)
        )
        if bounds:
            other_cells = bounds.other_cells(
                query_points, query_table["cell"].to_numpy(), radii
            )
            result = result.append_column("others", other_cells)
        return result

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / _TILE_SIDE).alias(name))

    def assign_tiles(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucketed = df.join(grid_sizes, "cell").withColumn(
            hash_axis, F.pmod(F.xxhash64(key), f"{hash_axis}s")
        )
        return bucketed.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1))
        )

    tile_key = ["cell", "row", "column"]
    passthrough_cols = ["query_id", "point", "cell", "column", "columns"]
    grid_sizes = F.broadcast(
        count_blocks(queries, "rows").join(count_blocks(points, "columns"), "cell")
    )
    candidate_rank = F.row_number().over(
        Window.partitionBy(tile_key).orderBy("candidate")
    )
    tiled_queries = assign_tiles(queries, "query_id", "row", "column").select(
        *tile_key, "columns", F.col("query_id").cast("bigint"), "point", "radius"
    )
    tiled_candidates = (
        assign_tiles(points, "candidate", "column", "row")
        .drop("columns")
        .withColumn("place", candidate_rank)
    )
    candidate_type = points.schema["candidate"].dataType.simpleString()
    schema = (
        "query_id bigint, point array<double>, cell bigint, column bigint, columns bigint, "
        f"radius double, neighbours array<struct<candidate: {candidate_type}, distance: double>>"
    )
    if bounds:
        schema += ", others array<bigint>"
    return (
        tiled_queries.groupBy(tile_key)
        .cogroup(tiled_candidates.groupBy(tile_key))
        .applyInArrow(search_tile, schema)
    )


def _split_into_leaves(
    points: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect a tile into equal-sized, NaN-padded leaves and return their indices and points."""
    count = points.shape[1]
    depth = (count // _LEAF_SIZE).bit_length()
    padding = -count % (1 << depth) if count else 1
    points = np.pad(points, [(0, 0), (0, padding)], constant_values=np.nan)
    indices = np.arange(points.shape[1])[None]
    for _ in range(depth):
        node_points = points[:, indices]
        widths = np.fmax.reduce(node_points, axis=2) - np.fmin.reduce(
            node_points, axis=2
        )
        split_coords = node_points[
            (widths.T / scales).argmax(axis=1), np.arange(len(indices))
        ]
        indices = np.take_along_axis(indices, split_coords.argsort(), 1).reshape(
            2 * len(indices), -1
        )
    return indices, points.take(indices, axis=1)


def _find_k_nearest(
    query_points: np.ndarray,
    candidate_points: np.ndarray,
    radii: np.ndarray,
    scales: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest candidates for each query point.

    Ties are broken by the lower index. ``radii`` is tightened in place during the search. If fewer
    than ``k`` candidates lie within a radius, the result is padded with an index one past the end.
    """
    missing_idx, (indices, leaf_points) = candidate_points.shape[1], _split_into_leaves(
        candidate_points, scales
    )
    boxes = BoundingBoxTree.around(
        np.fmin.reduce(leaf_points, axis=2), np.fmax.reduce(leaf_points, axis=2), scales
    )
    best_indices = np.full((len(radii), k), missing_idx)
    best_distances = np.full((len(radii), k), np.inf)
    for rows, nodes, _ in boxes.walk(query_points, radii):
        leaves = nodes - boxes.first_leaf
        distances = euclidean_distances(
            query_points[:, rows, None], (axis[leaves] for axis in leaf_points), scales
        )
        in_radius = distances <= radii[rows, None]
        has_match = in_radius.any(axis=1)
        rows = rows[has_match]
        in_radius = in_radius[has_match]
        merged_indices = np.hstack(
            [
                best_indices[rows],
                np.where(in_radius, indices[leaves[has_match]], missing_idx),
            ]
        )
        distances = np.hstack(
            [best_distances[rows], np.where(in_radius, distances[has_match], np.inf)]
        )
        order = np.lexsort((merged_indices, distances.round(TIE_DECIMALS)))[:, :k]
        best_indices[rows], best_distances[rows] = (
            np.take_along_axis(arr, order, 1) for arr in (merged_indices, distances)
        )
        # Add a tolerance: a point slightly farther than the k-th neighbour may still tie with it.
        max_distance = best_distances[rows, -1] * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS
        radii[rows] = np.minimum(radii[rows], max_distance)
    return best_indices, best_distances
