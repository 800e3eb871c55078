"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. Documents with the same prefix and set size would pass the same filters, so they are
grouped (Bouros et al., "Spatio-textual similarity joins", 2012). Group pairs are pruned by size,
position and parity bitmap filters, expanded into member pairs, and verified against the full texts.
Identical sets are deduplicated first. The filters produce no false negatives, barring a 64-bit
hash collision.

A document's shingle set contains its distinct n-grams of ``width`` words, split on ASCII
whitespace, with A to Z lowercased. A shorter document has a single shingle of all its words. Null
or wordless text has an empty set and matches nothing; rows with a null id also match nothing. Rows
with the same id are treated as one document with the matches of all their texts. The similarity
threshold is inclusive. Columns other than the integer id and the text are ignored.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import whole_text
from pitchframe.llm.components import connected_components, with_component_id
from pitchframe.llm.shingle_sets import (
    FOLDED_BITMAP_WORDS,
    Shingling,
    symmetric_difference_lower_bound,
)
from pitchframe.llm.storage import broadcast_if_small
from pitchframe.operators.joins import join_skewed_summary
from pitchframe.sources.workspace import Workspace

_SETS_PER_STRIPE = 512
_PAIRS_PER_SET = 32
# Posting lists with at most this many sets yield too few pairs to need bitmap filters or sampling.
_MAX_SHORT_POSTING_LIST_SIZE = 16
_DIGEST_COLUMNS = ("digest_high", "digest_low")


class SimilarityEdges(NamedTuple):
    """Edges between distinct shingle sets, and a mapping of documents to their representatives."""

    pairs: DataFrame
    membership: DataFrame

    def counts(self) -> DataFrame:
        """Return the ``doc_id`` and degree (``n_links``) of each row in ``membership``.

        Edges to exact duplicates are counted from group sizes without being materialized.
        """
        copy_counts = self.membership.groupBy("original").agg(
            F.count("*").alias("copies")
        )
        symmetric_edges_expr = (
            "stack(2, doc_id, other_id, other_id, doc_id) AS (linked, original)"
        )
        neighbor_counts = join_skewed_summary(
            self.pairs.selectExpr(symmetric_edges_expr).distinct(),
            copy_counts,
            "original",
        )
        duplicate_counts = copy_counts.selectExpr("original", "copies - 1 AS n_links")
        partial_counts = duplicate_counts.union(
            neighbor_counts.select("linked", "copies")
        )
        totals = partial_counts.groupBy("original").agg(
            F.sum("n_links").alias("n_links")
        )
        return join_skewed_summary(self.membership, totals, "original").select(
            "doc_id", "n_links"
        )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Large clusters of near duplicates are first connected with a few edges per member. Only
    cross-cluster pairs then remain to be checked, which avoids an all-pairs expansion. The result
    still equals the connected components of the full graph. A null id gets a null ``component_id``.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        join = _GroupedSimilarityJoin(
            docs, width, threshold, id_col, text_col, workspace
        )
        return workspace.keep(
            with_component_id(join.sizes, "doc_id", join.components())
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id is null or the lowest in its cluster.

    Rows with the same non-null id and the same text are deduplicated if the text contains words.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        join = _GroupedSimilarityJoin(
            docs, width, threshold, id_col, text_col, workspace
        )
        ids_to_drop = workspace.keep(
            join.components().select(F.col("node").alias(id_col))
        )
        repeated_ids = workspace.keep(join.repeated_ids().subtract(ids_to_drop))
    excluded_ids = broadcast_if_small(ids_to_drop.union(repeated_ids))
    unique_docs = docs.join(
        excluded_ids, docs[id_col] == excluded_ids[id_col], "left_anti"
    )
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids),
        docs[id_col] == repeated_ids.doc_id,
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityEdges:
    """Return all similar pairs of distinct sets, for callers that need more than the clusters.

    ``pairs`` contains ``doc_id``, a smaller ``other_id``, and their ``intersection`` and ``union``
    sizes. ``membership`` maps each ``doc_id`` with a non-empty set to its representative,
    ``original``. The number of pairs is quadratic in the size of a near-duplicate cluster.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        join = _GroupedSimilarityJoin(
            docs, width, threshold, id_col, text_col, workspace
        )
        singletons = join.members.withColumn("component_id", F.col("doc_id"))
        candidates, _ = join.pairs_between_classes(singletons)
        pairs = join.verify(candidates)
        return SimilarityEdges(
            workspace.keep(pairs),
            workspace.keep(join.roles.select("doc_id", "original")),
        )


class _GroupedSimilarityJoin:
    """Materialized corpus summaries and the join stages that derive similarity edges from them.

    ``roles`` maps each document to its ``original`` (the lowest id with the same set) and its
    ``leader`` (the lowest id with the same prefix and size). Groups are keyed by leader, and only
    originals are members.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        id_col: str,
        text_col: str,
        workspace: Workspace,
    ) -> None:
        self._workspace = workspace
        self._shingling = Shingling(
            width, Fraction(threshold).limit_denominator(1_000_000)
        )
        self._above, self._below = self._shingling.threshold.as_integer_ratio()
        self._docs = docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            whole_text(text_col).alias("text"),
        )
        profile = self._shingling.profile(
            "text", self._shingling.frequencies(self._docs)
        )
        profiled = self._docs.select("doc_id", profile.alias("p")).select(
            "doc_id", "p.*"
        )
        profiles = workspace.store(
            profiled.withColumn("group", F.xxhash64("size", "prefix"))
        )
        self.sizes = profiles.selectExpr("doc_id", "bigint(size) AS n_shingles")
        self._profiles = profiles.filter("size > 0 AND doc_id IS NOT NULL")
        self.roles = workspace.store(self._find_roles())
        self.members = self.roles.filter("doc_id = original").select(
            "doc_id", "leader", "folded"
        )
        self._postings = workspace.store(self._shared_postings())

    def components(self) -> DataFrame:
        """Return the similarity graph's components, in the format of ``connected_components``.

        A small sample of the pairs between two large clusters is enough to merge them, so
        candidates are checked under a growing budget until a final pass covers all remaining pairs.
        """
        duplicate_edges = self.roles.filter("doc_id != original").select(
            "doc_id", "original"
        )
        clusters = self._joined(duplicate_edges, self._pairs_with_pivots())
        pair_budget = _PAIRS_PER_SET * self.members.count()
        is_complete = False
        while not is_complete:
            members = self._workspace.store(
                with_component_id(self.members, "doc_id", clusters)
            )
            pairs, is_complete = self.pairs_between_classes(members, pair_budget)
            clusters = self._joined(clusters, pairs)
            pair_budget = 8 * pair_budget
        return clusters

    def repeated_ids(self) -> DataFrame:
        """Return the ids shared by multiple rows with non-empty shingle sets."""
        return (
            self._profiles.groupBy("doc_id")
            .count()
            .filter("count > 1")
            .select("doc_id")
        )

    def _joined(self, known_edges: DataFrame, pairs: DataFrame) -> DataFrame:
        verified_edges = self.verify(pairs).select("doc_id", "other_id")
        return connected_components(known_edges.union(verified_edges), self._workspace)

    def _find_roles(self) -> DataFrame:
        keys = self._profiles.select("doc_id", "group", "folded", *_DIGEST_COLUMNS)
        originals = keys.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("original")
        )
        leaders = keys.groupBy("group").agg(F.min("doc_id").alias("leader"))
        roles = join_skewed_summary(
            join_skewed_summary(keys.distinct(), originals, *_DIGEST_COLUMNS),
            leaders,
            "group",
        )
        return roles.drop(*_DIGEST_COLUMNS)

    def _shared_postings(self) -> DataFrame:
        """Build an inverted index with one row per group and shared prefix shingle.

        ``reach`` is the largest set size the group can match if this is their first common shingle,
        so the size filter and the position filter both reduce to ``size <= reach``.
        """
        non_leaders = self.roles.filter("doc_id != leader").select("doc_id", "group")
        groups = self._profiles.join(
            broadcast_if_small(non_leaders), ["doc_id", "group"], "left_anti"
        )
        postings = groups.selectExpr(
            "doc_id", "size", "posexplode(prefix) AS (position, shingle)"
        )
        shared_shingles = (
            postings.groupBy("shingle").count().filter("count > 1").select("shingle")
        )
        max_size_expr = (
            f"(size - position) * {self._above + self._below}L div {self._above} - size"
        )
        return join_skewed_summary(
            postings, shared_shingles, "shingle", how="left_semi"
        ).selectExpr("shingle", "doc_id AS leader", "size", f"{max_size_expr} AS reach")

    def _pairs_with_pivots(self) -> DataFrame:
        """Select up to two candidates per set from its leader and the pivots of its shingles.

        A shingle's pivot is the group with the fewest rarer shingles, which is usually the source
        text that the others were copied from.
        """
        posting = F.struct("leader", "size", "reach")
        pivot = F.min_by(posting, F.struct(F.col("size") / F.col("reach"), "leader"))
        pivots = self._postings.groupBy("shingle").agg(pivot.alias("pivot"))
        pivot_pairs = join_skewed_summary(self._postings, pivots, "shingle").filter(
            "leader != pivot.leader AND size <= pivot.reach AND pivot.size <= reach"
        )
        leader_pairs = self.members.filter("doc_id != leader").select(
            "doc_id", "leader"
        )
        pairs = leader_pairs.union(pivot_pairs.select("leader", "pivot.leader"))
        nearest_id = F.min_by("other_id", F.struct("difference", "other_id"))
        selected_ids = F.explode(
            F.array_distinct(F.array(nearest_id, F.min("other_id")))
        )
        return (
            self._plausible(pairs).groupBy("doc_id").agg(selected_ids.alias("other_id"))
        )

    def pairs_between_classes(
        self, members: DataFrame, pair_budget: float = math.inf
    ) -> tuple[DataFrame, bool]:
        """Return candidate pairs of ``members`` with different ``component_id`` values.

        Members are sampled if the estimated pair count exceeds ``pair_budget``. The returned flag
        is true if all members were included.
        """
        groups = self._workspace.store(_summarize_groups(members))
        labeled_postings = self._postings.join(
            groups.select("leader", "class", "members"), "leader"
        )
        postings = self._workspace.store(
            _filter_cross_cluster_postings(labeled_postings)
        )
        self_pairs = groups.filter("class IS NULL").select(
            "leader", "leader", "members", "members"
        )
        high_fanout_pairs = self._pairs_in_long_lists(
            postings.filter("is_long"), groups
        ).union(self_pairs)
        group_pairs = high_fanout_pairs.union(
            _generate_candidate_pairs(postings.filter("NOT is_long"))
        )
        estimated_count = (
            high_fanout_pairs.agg(
                F.expr("sum(double(members) * other_members)")
            ).first()[0]
            or 0
        )
        sample_modulus = (
            math.ceil(estimated_count / pair_budget)
            if estimated_count > pair_budget
            else 1
        )

        def is_sampled(id_col: str) -> Column:
            return F.xxhash64(id_col) % sample_modulus == 0

        endpoints = members.select("doc_id", "leader", "component_id")
        pairs = (
            group_pairs.filter(is_sampled("leader") | (F.col("members") > 1))
            .select("leader", "other_leader")
            .distinct()
            .join(endpoints.filter(is_sampled("doc_id")), "leader")
            .join(
                endpoints.toDF("other_id", "other_leader", "other_component_id"),
                "other_leader",
            )
            .filter("component_id != other_component_id")
        )
        ordered_pairs = pairs.selectExpr(
            "greatest(doc_id, other_id)", "least(doc_id, other_id)"
        )
        return self._plausible(ordered_pairs).drop("difference"), sample_modulus == 1

    def _pairs_in_long_lists(self, postings: DataFrame, groups: DataFrame) -> DataFrame:
        """Run ``_generate_candidate_pairs`` with an extra filter on the folded parity bitmaps."""
        difference = sum(
            F.expr(
                f"bit_count(a.all_{word} & ~b.any_{word} | b.all_{word} & ~a.any_{word})"
            )
            for word in range(FOLDED_BITMAP_WORDS)
        )
        with_bitmaps = postings.join(groups.drop("class", "members"), "leader")
        return _generate_candidate_pairs(
            with_bitmaps, self._allows(difference, "a.size", "b.size")
        )

    def _allows(self, difference: Column, size: str, other_size: str) -> Column:
        """Check whether two sets with this symmetric ``difference`` size can meet the threshold."""
        total_size = F.col(size).cast("bigint") + F.col(other_size)
        scaled_max_difference = total_size * (self._below - self._above)
        return (
            difference.cast("bigint") * (self._below + self._above)
            <= scaled_max_difference
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Return distinct id pairs passing the bitmap filter, with a ``difference`` lower bound."""
        bitmaps = self._profiles.select("doc_id", "size", "parity")
        compared = (
            pairs.toDF("doc_id", "other_id")
            .distinct()
            .join(bitmaps, "doc_id")
            .join(bitmaps.toDF("other_id", "other_size", "other_parity"), "other_id")
            .withColumn(
                "difference", symmetric_difference_lower_bound("parity", "other_parity")
            )
        )
        candidates = compared.filter(
            self._allows(F.col("difference"), "size", "other_size")
        )
        return candidates.select("doc_id", "other_id", "difference")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold. Only the referenced texts are shuffled."""
        pairs = self._workspace.store(pairs)
        candidate_ids = pairs.select("doc_id").union(pairs.select("other_id"))
        texts = self._docs.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        ).hint("merge")
        text_pairs = pairs.join(texts, "doc_id").join(
            texts.toDF("other_id", "other_text"), "other_id"
        )
        overlaps = text_pairs.withColumn(
            "overlap", self._shingling.overlap("text", "other_text")
        )
        overlap_sizes = overlaps.select("doc_id", "other_id", "overlap.*")
        return overlap_sizes.filter(
            F.col("intersection") * self._below >= F.col("union") * self._above
        )


def _summarize_groups(members: DataFrame) -> DataFrame:
    """Aggregate each group's member count, cluster id (``class``, null if mixed) and parity bits.

    A bit set in one group's ``all`` mask and unset in another's ``any`` mask differs for every
    member pair across the two groups.
    """
    min_component = F.min("component_id")
    max_component = F.max("component_id")
    folded = F.col("folded")
    return members.groupBy("leader").agg(
        F.count("*").alias("members"),
        F.when(min_component == max_component, min_component).alias("class"),
        *(
            F.bit_and(folded[word]).alias(f"all_{word}")
            for word in range(FOLDED_BITMAP_WORDS)
        ),
        *(
            F.bit_or(folded[word]).alias(f"any_{word}")
            for word in range(FOLDED_BITMAP_WORDS)
        ),
    )


def _filter_cross_cluster_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of cross-cluster shingles, flagging those outside the dominant cluster."""
    dominant_cluster = F.max(
        F.when(F.isnotnull("class"), F.struct("sets", "class"))
    ).alias("commonest")
    agg_exprs = F.sum("sets").alias("sets"), F.min("smallest").alias("smallest")
    weighted_postings = postings.withColumnsRenamed(
        {"members": "sets", "size": "smallest"}
    )
    cluster_stats = weighted_postings.groupBy("shingle", "class").agg(*agg_exprs)
    shingle_stats = cluster_stats.groupBy("shingle").agg(dominant_cluster, *agg_exprs)
    shared_shingles = shingle_stats.filter("sets > coalesce(commonest.sets, 0)")
    eligible_postings = join_skewed_summary(
        postings, shared_shingles, "shingle"
    ).filter("smallest <= reach")
    return eligible_postings.select(
        *postings.columns,
        F.expr("(class = commonest.class) IS NOT TRUE").alias("outsider"),
        (F.col("sets") > _MAX_SHORT_POSTING_LIST_SIZE).alias("is_long"),
        F.ceil(F.col("sets") / _SETS_PER_STRIPE).alias("stripes"),
    )


def _generate_candidate_pairs(
    postings: DataFrame, extra_condition: Column | bool = True
) -> DataFrame:
    """Return the cross-cluster group pairs that share a shingle and pass the filters.

    Groups in a shingle's dominant cluster need no comparison with each other, so only the rest
    probe its posting list. Long lists are salted into stripes, with the probes replicated to each.
    All filters are join conditions, so rejected pairs are never materialized.
    """
    all_stripes = F.expr("explode(sequence(0, stripes - 1))")
    probes = postings.filter("outsider").withColumn("stripe", all_stripes)
    salted_postings = postings.withColumn(
        "stripe", F.pmod(F.xxhash64("leader"), "stripes")
    )
    return (
        probes.alias("a")
        .join(salted_postings.alias("b").hint("merge"), ["shingle", "stripe"])
        .filter(
            "a.size <= b.reach AND b.size <= a.reach AND (a.class = b.class) IS NOT TRUE"
        )
        .filter(F.expr("a.leader < b.leader OR NOT b.outsider") & extra_condition)
        .select("a.leader", "b.leader", "a.members", "b.members")
        .toDF("leader", "other_leader", "members", "other_members")
    )
