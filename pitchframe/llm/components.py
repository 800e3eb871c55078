"""Distributed connected components for graphs that may not fit on one machine.

Each task contracts the edges in its partition. While any component remains fragmented, the
large-star and small-star steps of Kiveris et al. ("Connected components in MapReduce and beyond",
2014) merge the fragments. Both steps use aggregations and joins, so a high-degree node is
distributed like any other hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.joins import join_skewed_summary
from pitchframe.sources.workspace import Workspace


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's non-root nodes and their roots (the smallest node in the component)."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(
    links: DataFrame, workspace: Workspace, links_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``component`` (smallest id), given two columns of non-null ids.

    The smallest node in each component is omitted; ``with_component_id`` handles this case.
    """
    edges = links.toDF("node", "component").selectExpr(
        "bigint(node)", "bigint(component)"
    )
    while True:
        edges = workspace.store(edges)
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        contracted = edges.repartition(n_partitions).mapInArrow(
            _contract_local_edges, "node bigint, component bigint"
        )
        edges = workspace.store(contracted)
        if n_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_component_id(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``df``. A row with no edges is its own component."""
    labelled = df.join(components.toDF(id_col, "component_id"), id_col, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_col))


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition := list(batches):
        nodes, roots = local_components(
            *(ids.to_numpy() for ids in pa.concat_batches(partition))
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, points)"
    )
    has_extra_edges = (F.count("*") > 1) & F.bool_or("points")
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    return join_skewed_summary(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("component", "node"))
    larger = _with_min_neighbour(symmetric_edges).filter("component > node")
    return larger.selectExpr(
        "component AS node", "least(smallest, node) AS component"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    node_expr = "if(component = smallest, node, component) AS node"
    return _with_min_neighbour(edges).selectExpr(node_expr, "smallest AS component")
