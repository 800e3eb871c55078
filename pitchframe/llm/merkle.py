"""Merkle manifests with per-record inclusion proofs, built by butterfly exchange.

Each source's records are the leaves of one tree. Its ``subroot`` is in turn a leaf of a top-level
tree, whose ``root`` identifies the whole dataset. Until a single node remains, each run of sixteen
siblings is replaced by the SHA-256 of their hex digests; the last run may have as few as one node.

Each tree is split into aligned partitions that hash their own subtrees. In each round, sixteen
partitions whose indices differ in one hexadecimal digit exchange their highest known nodes. Each
appends the sibling nodes to its proof and computes the common parent. After the last round, every
partition has the root and its full proof path, so no top-down pass is needed, and no task sees more
than one partition's leaves or sixteen nodes of a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.ordering import with_position
from pitchframe.sources.workspace import Workspace

_DIGEST_HEX_LENGTH = 64
# Each proof step holds the concatenated digests of a node's left and right siblings.
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """Configuration for leaf hashing and tree shape.

    A leaf hashes the ``fields`` of a record. Leaves are grouped by ``source_col`` and ordered by
    ``id_col``. A partition spans the lowest ``local_levels`` of a tree; this setting does not
    affect the digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_col: str = "doc_id"
    source_col: str = "source"
    fanout: int = 16
    local_levels: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError(
                "a tree needs a fanout of two and a partition needs a level"
            )

    @property
    def partition_leaves(self) -> int:
        """The number of leaves in a full partition."""
        return self.fanout**self.local_levels

    def leaf(self) -> Column:
        """Hash a record, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = (
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
        )
        return _sha256(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))
        )

    def partition_of(self, position_col: str) -> Column:
        """Return the partition index (``part``) for the leaf position in ``position_col``."""
        return F.expr(f"{position_col} DIV {self.partition_leaves}").alias("part")


@dataclass(frozen=True)
class Manifest:
    """A compact representation of all inclusion proofs, which are expanded on demand.

    ``entries`` has each record's ``tree``, ``position``, ``doc_id`` and ``leaf``. ``branches`` has
    each partition's ``upper`` proof, with the corresponding ``subroot`` and ``root``.
    """

    entries: DataFrame
    branches: DataFrame
    layout: ManifestLayout

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, layout: ManifestLayout = ManifestLayout()
    ) -> Manifest:
        """Read a manifest from ``path``. It must have been written with the same ``layout``."""
        entries, branches = (
            spark.read.parquet(f"{path}/{name}") for name in ("entries", "branches")
        )
        return cls(entries, branches, layout)

    def write(self, path: str) -> None:
        """Write the manifest as Parquet to a new directory at ``path``."""
        self.entries.write.parquet(f"{path}/entries")
        self.branches.write.parquet(f"{path}/branches")

    def root(self) -> str | None:
        """Return the root digest to publish with the dataset, or None if the dataset is empty."""
        row = self.branches.select("root").first()
        return row.root if row else None

    def proofs(self) -> DataFrame:
        """Return each record's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        with_proofs = _with_proof(
            self.entries, self.entries, self.branches, self.layout
        )
        return with_proofs.select("doc_id", "leaf", "subroot", "root", "proof")

    def verify(self, records: DataFrame) -> DataFrame:
        """Verify ``records`` by recomputing the root from each record's digest and proof.

        Returns the stored ``proofs`` columns, the recomputed ``folded_root``, and a ``verified``
        flag that is true if the roots match. If entries share an id (including null), a record
        matches the first with the same digest, falling back to the first with that id. Records with
        unknown ids get nulls and are not verified. Duplicate records are preserved.
        """
        join_key = F.struct(F.col(self.layout.id_col).alias("doc_id")).alias("id")
        digests = records.select(join_key, self.layout.leaf().alias("claimed"))
        entries = self.entries.withColumns(
            {"id": F.struct("doc_id"), "claimed": F.col("leaf")}
        )
        first_entry = F.min(F.struct("tree", "position", "leaf"))
        matched = (
            digests.join(
                entries.groupBy("id").agg(first_entry.alias("by_id")), "id", "left"
            )
            .join(
                entries.groupBy(digests.columns).agg(first_entry.alias("same")),
                digests.columns,
                "left",
            )
            .select("id.doc_id", "claimed", F.coalesce("same", "by_id").alias("entry"))
            .select("doc_id", "claimed", "entry.*")
        )
        with_proofs = _with_proof(matched, self.entries, self.branches, self.layout)
        computed_root = compute_root_from_proof(F.col("claimed"), "proof").alias(
            "folded_root"
        )
        results = with_proofs.select(
            "doc_id", "leaf", "subroot", "root", "proof", computed_root
        )
        return results.withColumn(
            "verified", F.expr("coalesce(folded_root = root, false)")
        )

    def missing(self, records: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of entries missing from or modified in ``records``."""
        digests = records.select(self.layout.id_col, self.layout.leaf())
        return self.entries.select("doc_id", "leaf").exceptAll(digests)


def build_manifest(
    records: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash all ``records`` into a manifest. Their content is read once and never shuffled.

    Sources are ordered by their UTF-8 bytes, and null sources and ids sort first. Ties on id are
    broken by leaf digest, and each duplicate row gets its own leaf. Null and empty fields hash
    differently. The root of a single-leaf tree is that leaf, and an empty table has no entries
    and no root. Columns not in the layout are ignored.
    """
    source = F.col(layout.source_col).cast("string")
    # The prefix distinguishes a null source from an empty one and makes null sort first.
    tree = F.coalesce(F.concat(F.lit("+"), source), F.lit("")).alias("tree")
    leaves = records.select(
        tree, F.col(layout.id_col).alias("doc_id"), layout.leaf().alias("leaf")
    )
    with Workspace(records.sparkSession, "manifest") as workspace:
        entries = workspace.keep(
            with_position(leaves, "tree", ["doc_id", "leaf"], workspace)
        )
        source_branches = workspace.store(_butterfly_merge(entries, layout))
        subroots = source_branches.filter("part = 0").selectExpr(
            "'' AS tree", "tree AS name", "node AS leaf"
        )
        sources = workspace.store(with_position(subroots, "tree", ["name"], workspace))
        top_branches = _butterfly_merge(sources, layout).withColumnRenamed(
            "node", "root"
        )
        subroot_proofs = _with_proof(sources, sources, top_branches, layout)
        subroot_proofs = subroot_proofs.selectExpr(
            "name AS tree", "leaf AS subroot", "root", "proof"
        )
        upper_proof = F.concat("upper", "proof").alias("upper")
        branches = source_branches.join(subroot_proofs, "tree").select(
            "tree", "part", "subroot", "root", upper_proof
        )
        return Manifest(entries, workspace.keep(branches), layout)


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Compute the Merkle root from a ``leaf`` and the sibling digests in its ``proof``."""
    return F.aggregate(
        proof, leaf, lambda node, step: _sha256(F.concat(step.left, node, step.right))
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a ``proof``, ordered bottom-up and left to right."""
    return _sha256(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
        )
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _has_level(level: int, layout: ManifestLayout) -> Column:
    """Check whether a tree with ``group_size`` leaves has more than one node at ``level``."""
    return F.col("group_size") > layout.fanout**level


def _build_proof_step(sibling_digests: Column, child_index: Column) -> Column:
    offset = (child_index * _DIGEST_HEX_LENGTH).cast("int")
    right = F.substr(sibling_digests, offset + _DIGEST_HEX_LENGTH + 1)
    return F.struct(F.left(sibling_digests, offset).alias("left"), right.alias("right"))


def _with_proof(
    targets: DataFrame, leaves: DataFrame, branches: DataFrame, layout: ManifestLayout
) -> DataFrame:
    """Add the branch columns and full ``proof`` for each ``tree`` and ``position`` in ``targets``."""

    def build_local_step(level: int) -> Column:
        node_index = F.expr(
            f"position % {layout.partition_leaves} DIV {layout.fanout**level}"
        )
        sibling_digests = F.col(f"runs_{level}")[F.floor(node_index / layout.fanout)]
        return F.when(
            _has_level(level, layout),
            _build_proof_step(sibling_digests, node_index % layout.fanout),
        )

    local_proof = F.array_compact(
        F.array(*map(build_local_step, range(layout.local_levels)))
    )
    partitions = _build_partition_subtrees(leaves, layout).join(
        branches, ["tree", "part"]
    )
    keyed_targets = targets.drop("group_size").withColumn(
        "part", layout.partition_of("position")
    )
    return keyed_targets.join(partitions, ["tree", "part"], "left").withColumn(
        "proof", F.concat(local_proof, "upper")
    )


def _build_partition_subtrees(leaves: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Compute each partition's sibling digests (``runs_<level>``) and subtree root (``node``)."""
    sorted_leaves = F.sort_array(F.collect_list(F.struct("position", "leaf")))["leaf"]
    grouped = leaves.groupBy("tree", layout.partition_of("position"))
    partitions = grouped.agg(
        F.max("group_size").alias("group_size"), sorted_leaves.alias("nodes")
    )
    starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(layout.fanout))
    runs = F.transform(
        starts, lambda start: F.array_join(F.slice("nodes", start, layout.fanout), "")
    )
    for level in range(layout.local_levels):
        parents = F.when(
            _has_level(level, layout), F.transform(f"runs_{level}", _sha256)
        )
        partitions = partitions.withColumn(f"runs_{level}", runs)
        partitions = partitions.withColumn("nodes", parents.otherwise(F.col("nodes")))
    return partitions.withColumn("node", F.col("nodes")[0]).drop("nodes")


def _butterfly_merge(leaves: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Compute the ``upper`` proof and tree root (``node``) for each ``tree`` and ``part``."""
    max_tree_size = leaves.agg(F.max("group_size")).first()[0] or 0
    empty_proof = F.array().cast(_PROOF_SCHEMA).alias("upper")
    partitions = _build_partition_subtrees(leaves, layout).select(
        "tree", "group_size", "part", "node", empty_proof
    )
    level = layout.local_levels
    while layout.fanout**level < max_tree_size:
        partitions = _run_exchange_round(partitions, level, layout)
        level += 1
    return partitions.filter(F.isnotnull("upper")).drop("group_size")


def _run_exchange_round(
    partitions: DataFrame, level: int, layout: ManifestLayout
) -> DataFrame:
    """Run one exchange round, replacing each partition's ancestor at ``level`` with its parent.

    The last subtree of a tree may be missing partitions, which would leave their peers without a
    sibling in later rounds. It is padded with placeholder rows that have a null proof; there are
    always fewer placeholders than real partitions.
    """
    fanout = layout.fanout
    stride = fanout ** (level - layout.local_levels)
    digit = F.expr(f"part DIV {stride} % {fanout}")
    groups = partitions.groupBy(
        "tree", "group_size", (F.col("part") - digit * stride).alias("lowest")
    )
    members = F.sort_array(F.collect_list(F.struct("part", "node", "upper")))
    gathered = groups.agg(members.alias("members"))
    exchanged = gathered.withColumn("run", F.array_join("members.node", ""))

    def build_next_state(child_index: Column) -> Column:
        upper_proof = F.array_append(
            F.get("members", child_index)["upper"],
            _build_proof_step(F.col("run"), child_index),
        )
        part = (F.col("lowest") + child_index.cast("bigint") * stride).alias("part")
        return F.struct(
            part, _sha256(F.col("run")).alias("node"), upper_proof.alias("upper")
        )

    num_slots = F.when(_has_level(level + 1, layout), fanout).otherwise(
        F.size("members")
    )
    next_states = F.transform(F.sequence(F.lit(0), num_slots - 1), build_next_state)
    output_states = F.when(_has_level(level, layout), next_states).otherwise(
        F.col("members")
    )
    return exchanged.select("tree", "group_size", F.inline(output_states))
