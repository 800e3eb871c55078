"""Task-local cosine similarity of embeddings: joins, random projections and exact link counts.

Every function expects rows with a ``node`` and a finite, non-zero ``vector``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import make_batch_udf, rebatch_by_group
from pitchframe.llm.components import local_components
from pitchframe.llm.ragged import RaggedArray
from pitchframe.operators.joins import join_skewed_summary

CODE_BITS = 62
# Maximum number of vectors compared pairwise in one matrix product.
_JOIN_BLOCK_SIZE = 512
_TILE_SIDE = 2048
# Vector elements per side of an audit tile. Larger tiles mean less replication in the shuffle.
_AUDIT_SIDE_VALUES = 1 << 22


def _l2_normalize(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors as a zero-padded float64 matrix, and their original dimensions."""
    ragged = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(ragged), ragged.lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < ragged.lengths[:, None]] = ragged.values
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), ragged.lengths


def _pairwise_cosines(
    left: np.ndarray, left_dims: np.ndarray, right: np.ndarray, right_dims: np.ndarray
) -> np.ndarray:
    """Return all cosines between two sets of unit vectors, with -inf where dimensions differ."""
    width = min(left.shape[1], right.shape[1])
    products = left[:, :width] @ right[:, :width].T
    products[left_dims[:, None] != right_dims] = -np.inf
    return products


def _top_k_neighbours(
    cosines: np.ndarray, k_per_row: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of each row's top-k cosines that meet its minimum."""
    columns = np.argsort(-cosines, axis=1, kind="stable")[:, : k_per_row.max()]
    meets_minimum = np.take_along_axis(cosines, columns, axis=1) >= min_cosines[:, None]
    rows, ranks = np.nonzero(
        meets_minimum & (np.arange(columns.shape[1]) < k_per_row[:, None])
    )
    return rows, columns[rows, ranks]


def random_projection_hashes(
    vector: Column | str, count: int, seed: tuple[int, ...]
) -> Column:
    """Return ``count`` LSH codes per vector, where each bit is the sign of a random projection."""

    def project_vectors(vectors: pa.Array) -> pa.Array:
        normalized, _ = _l2_normalize(vectors)
        planes = np.random.default_rng(seed).standard_normal(
            (normalized.shape[1], count * CODE_BITS)
        )
        signs = (
            normalized @ code_planes > 0 for code_planes in np.hsplit(planes, count)
        )
        codes = np.column_stack(
            [bits @ (1 << np.arange(CODE_BITS)) for bits in signs]
        ).ravel()
        return RaggedArray(codes, np.arange(len(normalized) + 1) * count).to_lists()

    return make_batch_udf(project_vectors, "array<bigint>", filtered_on=True)(vector)


def join_within_cells(
    members: DataFrame, threshold: float, min_neighbours: int, max_neighbours: int
) -> DataFrame:
    """Run a similarity self-join within each size-bounded ``cell``.

    Each member gets its ``min_neighbours`` nearest neighbours, or all that meet ``threshold`` up to
    ``max_neighbours``, provided the cosine is at least its ``floor``. Large cells are sorted by
    ``order`` and joined in blocks. Returns ``node``, ``other`` and ``cosine``. Rows with a null
    cosine are bridge edges: they preserve the connected components of all links found here,
    including links cut from the neighbour lists.
    """

    def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cells in rebatch_by_group(batches, "cell"):
            vectors, dims = _l2_normalize(batch["vector"])
            nodes = batch["node"].to_numpy()
            min_cosines = batch["floor"].to_numpy()
            candidates, bridges = [], [(nodes[:0], nodes[:0])]
            for cell in cells:
                for start in range(cell.start, cell.stop, _JOIN_BLOCK_SIZE):
                    block = slice(start, min(start + _JOIN_BLOCK_SIZE, cell.stop))
                    cosines = _pairwise_cosines(
                        vectors[block], dims[block], vectors[block], dims[block]
                    )
                    np.fill_diagonal(cosines, -np.inf)
                    if (linked := cosines >= threshold).any():
                        bridges.append(
                            local_components(*nodes[block][np.argwhere(linked).T])
                        )
                    k_per_row = np.clip(
                        linked.sum(axis=1), min_neighbours, max_neighbours
                    )
                    src, dst = _top_k_neighbours(cosines, k_per_row, min_cosines[block])
                    candidates.append(
                        (nodes[block][src], nodes[block][dst], cosines[src, dst])
                    )
            names = ["node", "other", "cosine"]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*candidates)], names
            )
            endpoints = [np.concatenate(column) for column in zip(*bridges)]
            yield pa.record_batch(
                [*endpoints, pa.nulls(len(endpoints[0]), pa.float64())], names
            )

    by_cell = members.repartition("cell").sortWithinPartitions("cell", "order", "node")
    return by_cell.mapInArrow(join_cells, "node bigint, other bigint, cosine double")


def true_link_counts(nodes: DataFrame, is_probe: Column, threshold: float) -> DataFrame:
    """Count each probe's ``true_links`` to all other ``nodes`` by brute force, omitting zeros.

    Blocks of probes are cross-joined with blocks of nodes in size-bounded tiles, in a single job.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        probes, candidates = _split_tile(tile)
        candidate_ids = candidates["node"].to_numpy()
        normalized_candidates = _normalize_tile_side(candidates)
        link_counts = np.zeros(len(probes), np.int64)
        for offset in range(0, len(probes), _JOIN_BLOCK_SIZE):
            probe_block = probes[offset : offset + _JOIN_BLOCK_SIZE]
            probe_ids = probe_block["node"].to_numpy()
            normalized_probes = _normalize_tile_side(probe_block)
            for start in range(0, len(candidates), _TILE_SIDE):
                block = slice(start, start + _TILE_SIDE)
                linked = (
                    _pairwise_cosines(
                        *normalized_probes,
                        *(part[block] for part in normalized_candidates),
                    )
                    >= threshold
                )
                linked &= probe_ids[:, None] != candidate_ids[block]
                link_counts[offset : offset + len(probe_ids)] += linked.sum(axis=1)
        return pa.table({"node": probes["node"], "links": link_counts}).filter(
            link_counts > 0
        )

    flagged = nodes.select("node", "vector", is_probe.alias("probe"))
    probe_count, node_count, max_dims = flagged.agg(
        F.count_if("probe"), F.count("*"), F.max(F.size("vector"))
    ).first()
    side = max(1, _AUDIT_SIDE_VALUES // (max_dims or 1))
    min_parallelism = min(
        nodes.sparkSession.sparkContext.defaultParallelism, node_count // _TILE_SIDE
    )
    rows = math.ceil(probe_count / side)
    columns = max(math.ceil(node_count / side), min_parallelism)
    with_grid = flagged.withColumns(
        {"rows": F.lit(max(rows, 1)), "columns": F.lit(max(columns, 1))}
    )
    tiles = _replicate_to_tiles(with_grid.filter("probe"), with_grid).select(
        "row", "column", "asking", "node", "vector"
    )
    partial_counts = tiles.groupBy("row", "column").applyInArrow(
        count_tile_links, "node bigint, links bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def count_crowded_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count the links of ``crowded`` members within their component without emitting the pairs.

    Blocks of crowded members are cross-joined with blocks of all members. Returns partial counts
    for both endpoints of each link: ``node``, ``links``, and ``linked_copies``, which weights each
    link by the other endpoint's ``copies``.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        queries, candidates = _split_tile(tile)
        linked = (
            _pairwise_cosines(
                *_normalize_tile_side(queries), *_normalize_tile_side(candidates)
            )
            >= threshold
        )
        linked &= queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
        # Crowded members count their own links as queries, so skip them to avoid double counting.
        reverse_linked = linked.T & ~candidates["crowded"].to_numpy()[:, None]
        counts = [
            {
                "node": src["node"],
                "links": adjacency.sum(1),
                "linked_copies": adjacency @ dst["copies"],
            }
            for src, adjacency, dst in (
                (queries, linked, candidates),
                (candidates, reverse_linked, queries),
            )
        ]
        return pa.concat_tables(map(pa.table, counts))

    grid_sizes = members.groupBy("component_id").agg(
        F.ceil(F.count_if("crowded") / _TILE_SIDE).alias("rows"),
        F.ceil(F.count("*") / _TILE_SIDE).alias("columns"),
    )
    with_grid = join_skewed_summary(
        members, grid_sizes.filter("rows > 0"), "component_id"
    )
    tiles = _replicate_to_tiles(with_grid.filter("crowded"), with_grid)
    schema = "node bigint, links bigint, linked_copies bigint"
    return tiles.groupBy("component_id", "row", "column").applyInArrow(
        count_tile_links, schema
    )


def _replicate_to_tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate nodes over ``rows`` by ``columns`` tiles, so each query-candidate pair occurs once."""

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    queries = queries.withColumns({"asking": F.lit(True), "row": hash_to_block("rows")})
    candidates = candidates.withColumns(
        {"asking": F.lit(False), "column": hash_to_block("columns")}
    )
    return queries.withColumn("column", explode_blocks("columns")).unionByName(
        candidates.withColumn("row", explode_blocks("rows"))
    )


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_query = tile["asking"].to_numpy()
    return tile.filter(is_query), tile.filter(~is_query)


def _normalize_tile_side(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _l2_normalize(side["vector"].combine_chunks())
