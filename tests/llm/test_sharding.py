"""Tests for balanced shards, contiguous positions and minimal data movement on rebalance."""

import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from pitchframe.llm import queries
from pitchframe.llm.sharding import SlotMap, measured, write_shards
from pitchframe.llm.storage import load
from tests.comparing import get_physical_plan, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def get_shard_sizes(rows, position="position"):
    """Return the bytes per shard, asserting that each shard's positions are contiguous from 0."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row[position] for row in shard_rows) == list(
            range(len(shard_rows))
        )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def make_corpus_df(spark, num_docs):
    """Build documents of varying size, a third of which share the same text."""
    text_expr = "if(id % 3 = 0, 'a copy', repeat('é', int(id * 7919 % 300))) AS text"
    return spark.range(num_docs).selectExpr("id AS doc_id", text_expr)


def compute_moved_fraction(slot_map_df):
    rows = slot_map_df.collect()
    moved_bytes = sum(row.bytes for row in rows if row.shard != row.previous_shard)
    return moved_bytes / sum(row.bytes for row in rows)


def test_rebalance_moves_few_slots_and_retains_all_versions(spark, folder):
    slot_map = SlotMap(spark, folder)
    records_df = measured(make_corpus_df(spark, 20_000), group_col="doc_id")
    assert [slot_map.rebalance(records_df, shards) for shards in (8, 8, 9, 6)] == [
        0,
        1,
        2,
        3,
    ]
    assert compute_moved_fraction(slot_map.read(1)) == 0
    assert compute_moved_fraction(slot_map.read(2)) == pytest.approx(1 / 9, abs=0.01)
    assert compute_moved_fraction(slot_map.read()) == pytest.approx(3 / 9, abs=0.01)
    for version, shards in ((0, 8), (2, 9), (3, 6)):
        shard_sizes = get_shard_sizes(slot_map.place(records_df, version).collect())
        assert sorted(shard_sizes) == list(range(shards))
        assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


@pytest.mark.parametrize("shards, least_whole", [(2, 201), (64, 130)])
def test_duplicates_are_colocated_when_shard_balance_allows(
    spark, folder, shards, least_whole
):
    slot_map = SlotMap(spark, folder)
    records_df = measured(make_corpus_df(spark, 20_000))
    slot_map.rebalance(records_df, shards)
    rows = slot_map.place(records_df).collect()
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert list(shards_per_text.values()).count(1) >= least_whole
    assert max(get_shard_sizes(rows).values()) < 1.05 * min(
        get_shard_sizes(rows).values()
    )


def test_versioned_assignments_are_stable_as_table_grows(spark, folder):
    def get_assignments(rows, version):
        assigned_df = slot_map.place(
            measured(make_documents_df(spark, rows)), version
        ).where("doc_id < 2000")
        return values(assigned_df, "virtual_slot", "shard", by="doc_id")

    def make_rows(ids, text=None):
        return [(doc_id, text or f"text {doc_id:04d}") for doc_id in ids]

    # One group is oversized only before the table grows, the other only afterwards.
    initial = make_rows(range(100), "once many") + make_rows(
        range(100, 110), "soon many"
    )
    initial += make_rows(range(110, 2000))
    expanded = (
        initial
        + make_rows(range(2000, 3000))
        + make_rows(range(3000, 3500), "soon many")
    )
    slot_map = SlotMap(spark, folder)
    for rows in (initial, expanded):
        slot_map.rebalance(measured(make_documents_df(spark, rows)), 24)
    before = get_assignments(initial, 0)
    after = get_assignments(expanded, 1)
    assert (
        get_assignments(expanded, 0) == before
        and get_assignments(initial[:1], 0) == before[:1]
    )
    assert len(set(before[:100])) > 90 and len(set(before[100:110])) == 1
    reassigned_ids = [
        doc_id for doc_id in range(2000) if before[doc_id][0] != after[doc_id][0]
    ]
    assert reassigned_ids == list(range(100, 110))


def reference_xxhash64(*fields):
    """Compute Spark's ``xxhash64`` in Python for strings and 64-bit integers."""
    digest = 42
    for field in fields:
        data = field.encode() if isinstance(field, str) else struct.pack("<q", field)
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - (digest >> 63 << 64)


def test_slots_shards_and_positions_match_reference_implementation(spark, folder):
    docs_df = make_corpus_df(spark, 3000)
    shards = 5
    slots = 256
    sizes = {tuple(row): len(row.text.encode()) + 8 for row in docs_df.collect()}
    hashes = {
        record: reference_xxhash64(record[0], reference_xxhash64(record[1]))
        for record in sizes
    }
    text_bytes = Counter()
    slot_bytes = Counter()
    slot_by_record = {}
    shard_by_slot = {}
    shard_sizes = [0] * shards
    for (_, text), size in sizes.items():
        text_bytes[text] += size
    total_bytes = text_bytes.total()
    large_group_bytes = 0
    split_groups = set()
    for size, _, text in sorted(
        (size, reference_xxhash64(t), t) for t, size in text_bytes.items()
    ):
        large_group_bytes += size * (size > total_bytes / shards / 50)
        if size > total_bytes / shards or large_group_bytes > total_bytes / 2:
            split_groups.add(text)
    for record, size in sizes.items():
        slot_by_record[record] = (
            hashes[record]
            if record[1] in split_groups
            else reference_xxhash64(record[1])
        ) % slots
        slot_bytes[slot_by_record[record]] += size
    for size, slot in sorted(
        ((size, slot) for slot, size in slot_bytes.items()), reverse=True
    ):
        shard_by_slot[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[shard_by_slot[slot]] += size
    expected, next_position = [], Counter()
    for slot, _, doc_id in sorted(
        (slot_by_record[record], hashes[record], record[0]) for record in sizes
    ):
        expected.append(
            (doc_id, slot, shard_by_slot[slot], next_position[shard_by_slot[slot]])
        )
        next_position[shard_by_slot[slot]] += 1

    slot_map = SlotMap(spark, folder, slots)
    slot_map.rebalance(measured(docs_df), shards)
    assigned_df = slot_map.place(measured(docs_df)).select(
        "doc_id", "virtual_slot", "shard", "position"
    )
    assert split_groups and sorted(assigned_df.collect()) == sorted(expected)


def test_edge_case_and_duplicate_rows_are_assigned_and_written(spark, folder):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id"), (None, None)]
    slot_map = SlotMap(spark, f"{folder}/map", slots=64)
    columns = (
        "size",
        "shard",
        "position",
        "count",
        "bytes",
        "section",
        "spread",
        "virtual_slot",
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), *columns)
    records_df = measured(docs_df)
    slot_map.rebalance(records_df, 3)
    write_shards(slot_map.place(records_df), f"{folder}/shards")
    written_rows = spark.read.parquet(f"{folder}/shards").collect()
    assert sorted(get_shard_sizes(written_rows)) == [0, 1, 2]
    assert Counter(
        (row.doc_id, row.size, row.bytes) for row in written_rows
    ) == Counter(
        (doc_id, len((text or "").encode()) + 8, "in the way") for doc_id, text in rows
    )


def test_slot_map_for_empty_table_distributes_slots_evenly(spark, folder):
    slot_map = SlotMap(spark, folder)
    empty_df = measured(make_documents_df(spark, []))
    slot_map.rebalance(empty_df, 4)
    assert slot_map.place(empty_df).collect() == []
    assert set(
        Counter(values(slot_map.read(), "shard", by="virtual_slot")).values()
    ) == {1024}
    with pytest.raises(ValueError, match="does not have 64 slots"):
        SlotMap(spark, folder, slots=64).read()


def test_shard_manifest_balances_bytes_without_python_udfs(spark, medium_dir):
    manifest_df = queries.shard_manifest(spark, medium_dir)
    shard_sizes = get_shard_sizes(manifest_df.collect(), position="slot")
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(manifest_df)
    )
    texts = map(
        str.encode, values(load(spark, medium_dir, "documents"), "text", by="doc_id")
    )
    actual = values(
        manifest_df, "size", "text_crc32", "law", "grown_shard", by="doc_id"
    )
    assert actual == [
        (len(text) + 8, zlib.crc32(text), "bytes", None) for text in texts
    ]
