"""Near-duplicate detection for embeddings using NN-descent.

Each vector keeps a short list of its nearest known neighbours, initialized from random projection
buckets (cells). Each iteration then compares a vector's neighbours with each other, since a
neighbour's neighbour is likely to be close too (Dong et al., "Efficient k-nearest neighbor graph
construction for generic similarity measures", 2011). A list grows when it is saturated with links,
i.e. pairs that meet the similarity threshold. Iteration stops once the link counts converge and a
brute-force audit shows sufficient recall. An isolated pair has no common neighbour and may be
missed by the audit, so it must be found by the projections alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.components import connected_components, with_component_id
from pitchframe.llm.vectors import (
    CODE_BITS,
    count_crowded_links,
    join_within_cells,
    random_projection_hashes,
    true_link_counts,
)
from pitchframe.operators.joins import join_skewed_summary
from pitchframe.sources.workspace import Workspace

_VECTORS_PER_PROJECTION_CELL = 64
_MAX_VECTORS_PER_CELL = 1024
_MIN_PROJECTIONS = 8
_VECTORS_PER_PROBE = 20


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for the NN-descent search.

    A neighbour list starts with capacity ``neighbours`` and doubles whenever links fill it. A
    vector with at least ``most_neighbours`` links is marked as crowded, and its links are counted
    against its whole connected component instead.

    The search stops when three conditions hold. Enough projections have been sampled for a pair at
    the threshold to share a cell with probability ``recall``. An iteration changes both the total
    link count and the count among uncrowded vectors by a fraction of at most ``settled_share``.
    And the audited recall is not below ``recall``. The audit compares one vector in twenty, but no
    fewer than about ``probes``, against all others.

    While recall is too low or unknown, each iteration samples ``projections`` new projections, by
    default enough to reach that probability in one iteration. The search raises an error if it
    needs more than ``most_passes`` iterations.
    """

    threshold: float = 0.95
    neighbours: int = 6
    most_neighbours: int = 96
    projections: int | None = None
    probes: int = 4096
    recall: float = 0.99
    settled_share: float = 0.001
    most_passes: int = 40
    seed: int = 0

    def projections_needed(self, num_bits: int) -> int:
        """Return how many ``num_bits``-bit projections achieve ``recall`` at the threshold."""
        bit_match_prob = 1 - math.acos(min(max(self.threshold, 0.0), 1.0)) / math.pi
        if (collision_prob := bit_match_prob**num_bits) == 1:
            return 1
        return math.ceil(
            math.log(max(1 - self.recall, math.ulp(1))) / math.log1p(-collision_prob)
        )


class NearDuplicateResult(NamedTuple):
    """One row per vector, the audited recall (None if unknown), and the number of iterations."""

    vectors: DataFrame
    recall: float | None
    passes: int


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    settings: NNDescentSettings = NNDescentSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NearDuplicateResult:
    """Link vectors whose cosine similarity, in double precision, is at least the threshold.

    Returns one row per integer id: ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its
    connected component) and ``kept`` (whether it is that minimum). There are no false positives.
    Identical vectors are deduplicated before the search and are always linked.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors
    of different dimensions are never linked. Duplicate ids collapse to one row, using the minimum
    valid vector. Null ids collapse to one kept row with no links or component. Other columns are
    ignored, and empty input returns no rows.
    """
    vector = F.col(vector_col)
    vec_id = F.col(id_col).cast("bigint")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = vec_id.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    cleaned = embeddings.select(
        vec_id.alias("vec_id"), F.when(is_valid, vector).alias("vector")
    )
    with Workspace(embeddings.sparkSession, "nn-descent") as workspace:
        deduped = workspace.store(
            cleaned.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        by_vector = deduped.filter("vector IS NOT NULL").groupBy("vector")
        nodes = by_vector.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        graph = _NeighbourGraph(workspace.store(nodes), settings, workspace)
        linked, recall, num_iterations = graph.descend()
        n_links = F.coalesce(F.expr("linked_copies + copies - 1"), F.lit(0))
        result = deduped.join(linked, "vector", "left").select(
            "vec_id",
            n_links.alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        result = result.withColumn("kept", F.expr("vec_id <=> component_id"))
        return NearDuplicateResult(workspace.keep(result), recall, num_iterations)


class _NeighbourGraph:
    """The k-NN graph of distinct vectors, stored as ``node``, ``other`` and ``cosine`` edges."""

    def __init__(
        self, nodes: DataFrame, settings: NNDescentSettings, workspace: Workspace
    ) -> None:
        self._nodes = nodes
        self._descent = settings
        self._workspace = workspace
        self._is_link = F.col("cosine") >= settings.threshold
        self._count = nodes.count()
        self._bits = (self._count // _VECTORS_PER_PROJECTION_CELL).bit_length()
        self._truth = self._probe_links()
        self._edges = nodes.limit(0).selectExpr("node", "node AS other", "0D AS cosine")
        self._lists = self._describe_lists()

    def descend(self) -> tuple[DataFrame, float | None, int]:
        """Refine the neighbour lists until they converge and pass the recall audit.

        Returns the result of ``linked_nodes``, its audited recall and the number of iterations.
        """
        settings = self._descent
        num_required = settings.projections_needed(self._bits)
        batch_size = settings.projections or max(num_required, _MIN_PROJECTIONS)
        num_sampled, totals, recall = 0, (0, 0), None
        for iteration in range(settings.most_passes):
            cells = self._neighbourhood_cells(iteration)
            if num_sampled < num_required or recall is None or recall < settings.recall:
                cells = cells.unionByName(self._projection_cells(iteration, batch_size))
                num_sampled += batch_size
            superseded = self._edges, self._lists
            self._edges = self._workspace.store(
                self._improved(self._offers(cells, iteration))
            )
            self._lists = self._workspace.store(self._describe_lists())
            self._workspace.release(*superseded)
            previous, totals = totals, self._link_totals()
            converged = iteration > 0 and all(
                abs(new - old) <= settings.settled_share * new
                for old, new in zip(previous, totals)
            )
            if converged and num_sampled >= num_required:
                # Neighbour lists may omit links to crowded vectors, so audit the final result.
                linked = self._workspace.store(self.linked_nodes())
                recall = self.audit(linked)
                if recall is None or recall >= settings.recall:
                    return linked, recall, iteration + 1
                self._workspace.release(linked)
            else:
                recall = self.audit(self._lists, up_to=settings.most_neighbours)
        recall_text = "unknown" if recall is None else f"{recall:.3f}"
        raise RuntimeError(
            f"unsettled after {settings.most_passes} passes and {num_sampled} of {num_required} projections; "
            f"recall is {recall_text}"
        )

    def audit(self, found: DataFrame, up_to: float = math.inf) -> float | None:
        """Return the mean recall of the probe vectors in the worst-performing stratum.

        Large clusters are easy to find and would mask missed pairs, so probes are stratified by
        degree into low, medium and crowded. Returns None if no probe has a link.
        """
        true_links = F.col("true_links")
        settings = self._descent
        low_degree = true_links < settings.neighbours
        crowded = true_links >= settings.most_neighbours
        joined = self._truth.join(found.select("node", "links"), "node", "left").fillna(
            0, "links"
        )
        recall = F.least(F.col("links") / F.least(true_links, F.lit(up_to)), F.lit(1.0))
        means = (
            F.avg(F.when(stratum, recall))
            for stratum in (low_degree, ~low_degree & ~crowded, crowded)
        )
        return min(
            (mean for mean in joined.agg(*means).first() if mean is not None),
            default=None,
        )

    def linked_nodes(self) -> DataFrame:
        """Return the nodes with their ``component_id``, ``links`` and ``linked_copies``."""
        settings = self._descent
        bridge_edges = self._edges.filter(F.isnull("cosine")).select("node", "other")
        components = connected_components(bridge_edges, self._workspace)
        is_crowded = F.coalesce(
            F.col("links") >= settings.most_neighbours, F.lit(False)
        )
        nodes = self._nodes.join(self._lists, "node", "left").select(
            *self._nodes.columns, is_crowded.alias("crowded")
        )
        nodes = self._workspace.store(with_component_id(nodes, "node", components))

        uncrowded_nodes = nodes.filter("NOT crowded").select("node", "copies")
        uncrowded_links = (
            _symmetrize_edges(self._edges.filter(self._is_link))
            .distinct()
            .join(uncrowded_nodes, "node", "left_semi")
            .join(uncrowded_nodes.toDF("other", "linked_copies"), "other")
            .selectExpr("node", "1L AS links", "linked_copies")
        )
        counts = uncrowded_links.union(count_crowded_links(nodes, settings.threshold))
        totals = counts.groupBy("node").agg(
            *(F.sum(c).alias(c) for c in counts.columns[1:])
        )
        return nodes.join(totals, "node", "left").fillna(0, ["links", "linked_copies"])

    def _probe_links(self) -> DataFrame:
        """Sample probe vectors and return ground-truth ``true_links`` for those with any links."""
        settings = self._descent
        num_probes = max(settings.probes, self._count // _VECTORS_PER_PROBE)
        bucket = F.pmod(
            F.xxhash64("node", F.lit(settings.seed)), F.lit(max(self._count, 1))
        )
        counts = true_link_counts(self._nodes, bucket < num_probes, settings.threshold)
        return self._workspace.store(counts)

    def _link_totals(self) -> tuple[int, int]:
        """Count all links in the neighbour lists, and those between two uncrowded vectors."""
        crowded_nodes = self._lists.filter(
            F.col("links") >= self._descent.most_neighbours
        )
        links = self._edges.filter(self._is_link)
        for endpoint in ("node", "other"):
            flags = crowded_nodes.selectExpr(
                f"node AS {endpoint}", f"true AS crowded_{endpoint}"
            )
            links = join_skewed_summary(links, flags, endpoint, how="left")
        both_uncrowded = F.isnull("crowded_node") & F.isnull("crowded_other")
        return tuple(links.agg(F.count("*"), F.count_if(both_uncrowded)).first())

    def _describe_lists(self) -> DataFrame:
        """Return each list's link count, minimum linked node and cosine cutoff for candidates."""
        is_full = F.count("*") >= self._descent.neighbours
        cutoff = F.when(
            is_full, F.least(F.min("cosine"), F.lit(self._descent.threshold))
        )
        return (
            self._edges.filter(F.isnotnull("cosine"))
            .groupBy("node")
            .agg(
                F.count_if(self._is_link).alias("links"),
                F.least("node", F.min(F.when(self._is_link, F.col("other")))).alias(
                    "leader"
                ),
                cutoff.alias("floor"),
            )
        )

    def _projection_cells(self, iteration: int, count: int) -> DataFrame:
        """Bucket vectors by the leading bits of each of ``count`` random projection hashes."""
        hashes = random_projection_hashes(
            "vector", count, (self._descent.seed, iteration)
        )
        hashed = self._nodes.select(
            "node", F.size("vector").alias("size"), hashes.alias("codes")
        )
        cell = F.xxhash64(
            "size", "projection", F.shiftright("order", CODE_BITS - self._bits)
        )
        return hashed.select(
            "*", F.posexplode("codes").alias("projection", "order")
        ).select(cell.alias("cell"), "node", "order")

    def _neighbourhood_cells(self, iteration: int) -> DataFrame:
        """Group each vector into a cell with its neighbours and reverse neighbours.

        Linked vectors have nearly identical neighbourhoods, so their cells are merged by ``leader``
        (the minimum linked node).
        """
        self_loops = self._lists.select("node", "node")
        pairs = (
            _symmetrize_edges(self._edges).union(self_loops).join(self._lists, "node")
        )
        cells = pairs.select(
            F.col("leader").alias("cell"), F.col("other").alias("node")
        ).distinct()
        return cells.withColumn("order", F.xxhash64("cell", "node", F.lit(iteration)))

    def _offers(self, cells: DataFrame, iteration: int) -> DataFrame:
        """Generate candidate edges within ``cells``, re-salting skewed cells on each iteration."""
        num_salts = F.ceil(F.count("*") / _MAX_VECTORS_PER_CELL)
        salt_counts = cells.groupBy("cell").agg(num_salts.alias("parts"))
        salt = F.pmod(F.xxhash64(F.lit(iteration), "node", "cell"), "parts")
        salted = join_skewed_summary(
            cells, salt_counts.filter("parts > 1"), "cell", how="left"
        ).select(F.xxhash64("cell", salt).alias("cell"), "node", "order")
        vectors = self._nodes.join(self._lists, "node", "left").select(
            "node", "vector", F.coalesce("floor", F.lit(-2.0)).alias("floor")
        )
        settings = self._descent
        members = join_skewed_summary(salted, vectors, "node")
        return join_within_cells(
            members, settings.threshold, settings.neighbours, settings.most_neighbours
        )

    def _improved(self, candidates: DataFrame) -> DataFrame:
        """Merge ``candidates`` into the graph, keeping each node's top-k edges and all bridges."""
        is_bridge = F.isnull("cosine")
        by_edge = self._edges.union(candidates).groupBy("node", "other", is_bridge)
        deduped = by_edge.agg(F.max("cosine").alias("cosine"))
        node_window = Window.partitionBy("node")
        rank = F.row_number().over(
            node_window.orderBy(F.desc_nulls_last("cosine"), "other")
        )
        capacity = self._room(F.count_if(self._is_link).over(node_window))
        flagged = deduped.withColumn("chosen", is_bridge | (rank <= capacity))
        return flagged.filter("chosen").select("node", "other", "cosine")

    def _room(self, links: Column) -> Column:
        """Return the list capacity, doubled until it exceeds ``links`` or reaches the maximum."""
        min_size = self._descent.neighbours
        max_size = self._descent.most_neighbours
        capacity = F.lit(max_size)
        for shift in reversed(range((max_size // min_size).bit_length())):
            capacity = F.when(links < min_size << shift, min_size << shift).otherwise(
                capacity
            )
        return capacity


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
