"""Tests of Merkle manifests against a pure-Python reference. All records are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import batched, groupby

import pytest

from pitchframe.llm.merkle import Manifest, ManifestLayout, build_manifest, proof_digest
from pitchframe.session import overridden
from pitchframe.sources.inputs import create_local_df
from tests.event_log import logged_stages
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(record):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in record
        )
    )


def build_reference_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for position, proof in enumerate(proofs):
            group, offset = divmod(position // leaves_per_node, fanout)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def build_reference_proofs(records, fanout=16):
    def source_key(record):
        return record[1] is not None, (record[1] or "").encode()

    sorted_records = sorted(
        records, key=lambda r: (source_key(r), r[0] is not None, r[0], leaf_of(r))
    )
    source_groups = [list(group) for _, group in groupby(sorted_records, source_key)]
    trees = [
        build_reference_tree(list(map(leaf_of, group)), fanout)
        for group in source_groups
    ]
    root, source_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return Counter(
        (record[0], leaf_of(record), subroot, root, (*leaf_proof, *source_proof))
        for group, (subroot, leaf_proofs), source_proof in zip(
            source_groups, trees, source_proofs
        )
        for record, leaf_proof in zip(group, leaf_proofs)
    )


def collect_proof_counts(proofs_df):
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


def make_source_records(sizes):
    return [
        (index * 7919 % 10_007, f"source {size}", "en", 1, f"text {index}")
        for size in sizes
        for index in range(size)
    ]


@pytest.fixture(scope="module")
def odd_records():
    sources = (None, "", "a", "B", "～", "😀")
    edge_case_records = [
        (-n, sources[n % 6], None, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tied_records = [
        (doc_id, "a", "é", None, text)
        for doc_id in (None, 5)
        for text in ("x", "y", "y")
    ]
    return [*edge_case_records, *tied_records, (None,) * 5]


@pytest.fixture(scope="module")
def odd_manifest(spark, odd_records):
    records_df = create_local_df(spark, odd_records, SCHEMA)
    return build_manifest(
        with_conflicting_columns(
            records_df, "leaf", "tree", "position", "root", "proof"
        )
    )


@pytest.mark.parametrize(
    "layout, sizes",
    [
        (ManifestLayout(), (1, 2, 16, 17, 255, 256, 257, 4096, 4097, *range(20, 29))),
        (ManifestLayout(fanout=3, local_levels=1), (*range(1, 31), 81, 82, 109, 244)),
        (ManifestLayout(), (1,)),
    ],
)
def test_proofs_match_reference_tree(spark, layout, sizes):
    records = make_source_records(sizes)
    manifest = build_manifest(create_local_df(spark, records, SCHEMA), layout)
    assert collect_proof_counts(manifest.proofs()) == build_reference_proofs(
        records, layout.fanout
    )


def test_null_tied_and_duplicate_rows_have_verifiable_leaves(
    spark, odd_records, odd_manifest
):
    assert collect_proof_counts(odd_manifest.proofs()) == build_reference_proofs(
        odd_records
    )
    records_df = with_conflicting_columns(
        create_local_df(spark, odd_records, SCHEMA), "id", "claimed", "verified"
    )
    verified_flags = [row.verified for row in odd_manifest.verify(records_df).collect()]
    assert verified_flags == [True] * len(odd_records)


def test_saved_manifest_detects_modified_added_and_deleted_records(
    spark, folder, odd_records, odd_manifest
):
    odd_manifest.write(folder)
    manifest = Manifest.read(spark, folder)
    original, deleted, *unchanged = odd_records
    modified = (*original[:4], "")
    added = (99, "a", None, None, "new")
    records_df = create_local_df(spark, [modified, added, *unchanged], SCHEMA)
    modified_result, added_result = (
        manifest.verify(records_df).filter("NOT verified").sort("doc_id").collect()
    )
    assert tuple(added_result) == (99, None, None, None, None, None, False)
    node_hash = leaf_of(modified)
    for left, right in modified_result.proof:
        node_hash = digest(left, node_hash, right)
    assert (modified_result.leaf, modified_result.folded_root) == (
        leaf_of(original),
        node_hash,
    )
    assert modified_result.root == manifest.root() != node_hash
    missing_leaves = {row.leaf for row in manifest.missing(records_df).collect()}
    assert missing_leaves == {leaf_of(original), leaf_of(deleted)}


def test_proof_digest_hashes_siblings_in_order(odd_manifest):
    for proof, actual in (
        odd_manifest.proofs().select("proof", proof_digest("proof")).collect()
    ):
        assert actual == digest(*(siblings for level in proof for siblings in level))


def test_empty_table_has_no_root(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    manifest = build_manifest(empty_df)
    assert (manifest.root(), manifest.verify(empty_df).collect()) == (None, [])
    with pytest.raises(ValueError, match="fanout of two"):
        ManifestLayout(fanout=1)


def test_skewed_source_and_duplicate_rows_are_distributed_across_tasks(spark, tmp_path):
    records_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS doc_id", "if(id % 100 = 1, 'small', 'hot') AS source"
    )
    coalescing_disabled = overridden(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    with coalescing_disabled, logged_stages(spark, tmp_path) as stages:
        manifest = build_manifest(records_df, ManifestLayout(fields=["doc_id"]))
        manifest.proofs().write.format("noop").mode("append").save()
    assert max(task.shuffled for stage in stages for task in stage) < 10_000
