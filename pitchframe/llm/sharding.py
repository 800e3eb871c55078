"""Sharding by fixed virtual slots, using only DataFrame operations.

Each record is hashed into one of a few thousand slots by its group key, so duplicates are
co-located. A persisted, versioned map assigns slots to shards and lists the skewed groups that
must be salted. A record's shard therefore depends only on the record and the map version, not on
the rest of the table. Rebalancing updates the map, and only the affected records move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.sources import versions
from pitchframe.sources.tables import overwrite_table

RECORD_OVERHEAD_BYTES = 8
# Keeps the slot map small enough to compute in a single task and broadcast.
MAX_SLOTS = 1 << 16
# Groups above this fraction of a shard's bytes count as large, which bounds how many there can be.
_LARGE_GROUP_FRACTION = 1 / 50
_SLOT_MAP_SCHEMA = "virtual_slot int, shard int, previous_shard int, bytes bigint, spread array<bigint>"


def measured(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    group_col: str | None = None,
) -> DataFrame:
    """Add the ``size``, ``group_hash`` and ``record_hash`` columns required by ``SlotMap``.

    The size is the UTF-8 byte length of the text (0 if null) plus a fixed overhead. Records are
    grouped by ``group_col``, which defaults to the text; null is treated as a regular key.
    Duplicate rows always share a slot. Empty input gives empty output. Existing columns with
    these names are overwritten, and all others are preserved.
    """
    text_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    return docs.withColumns(
        {
            "size": text_bytes + RECORD_OVERHEAD_BYTES,
            "group_hash": F.xxhash64(group_col or text_col),
            "record_hash": F.xxhash64(key_col, F.xxhash64(text_col)),
        }
    )


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map stored in ``folder``. The number of ``slots`` is fixed."""

    spark: SparkSession
    folder: str
    slots: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.slots <= MAX_SLOTS:
            raise ValueError(f"the number of slots must lie between 1 and {MAX_SLOTS}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the map, defaulting to the latest.

        Returns one row per ``virtual_slot`` with its ``shard``, ``previous_shard`` and ``bytes``.
        ``spread`` lists the hashes of its salted groups, whose records are hashed individually.
        """
        for candidate in versions.iter_versions_desc(self.spark, self.folder):
            if version in (None, candidate.number):
                slot_map = self.spark.read.schema(_SLOT_MAP_SCHEMA).parquet(
                    candidate.path
                )
                if slot_map.count() != self.slots:
                    raise ValueError(
                        f"the map in {self.folder} does not have {self.slots} slots"
                    )
                return slot_map
        raise FileNotFoundError(f"there is no such slot map in {self.folder}")

    def rebalance(
        self, records: DataFrame, num_shards: int, tolerance: float = 0.01
    ) -> int:
        """Write a map that balances ``measured`` records by byte size, and return its version.

        The target shard size is an equal share of the total bytes. A shard within ``tolerance`` of
        the target keeps all its slots; otherwise it keeps as many as fit. The remaining slots (all
        of them on the first run) are assigned to the least-loaded shard, largest first, with ties
        broken by lowest shard ID. Slots are never split, so shard sizes can differ by the size of
        the largest slot. Empty slots are assigned round-robin.

        Balance takes priority over co-location. A group is salted if it exceeds the target size,
        or if large groups would leave less than half the bytes available for balancing. It then
        stays salted in later versions for as long as it is large.
        """
        if not 1 <= num_shards <= self.slots:
            raise ValueError(
                f"the number of shards must lie between 1 and {self.slots}"
            )
        version = versions.get_next_version_number(self.spark, self.folder)
        if version:
            previous_map = self.read().drop("previous_shard", "bytes")
        else:
            all_slots = self.spark.range(self.slots, numPartitions=1)
            null_columns = "int(NULL) AS shard", "CAST(NULL AS array<bigint>) AS spread"
            previous_map = all_slots.selectExpr(
                "int(id) AS virtual_slot", *null_columns
            )
        salted_groups = _select_groups_to_salt(
            records, num_shards, _get_salted_groups(previous_map)
        )
        slotted_records = self._slotted(records, salted_groups)
        slot_sizes = slotted_records.groupBy("virtual_slot").agg(
            F.sum("size").alias("bytes")
        )
        sized_slots = previous_map.join(
            F.broadcast(slot_sizes), "virtual_slot", "left"
        ).fillna({"bytes": 0})
        sized_slots = sized_slots.withColumnRenamed("shard", "previous_shard")
        new_map = _assign_slots_greedily(
            _unassign_excess_slots(sized_slots, num_shards, tolerance), num_shards
        )
        by_slot = salted_groups.groupBy(
            self._slot_of(F.col("group_hash")).alias("virtual_slot")
        )
        salted_hashes = by_slot.agg(
            F.sort_array(F.collect_list("group_hash")).alias("spread")
        )
        overwrite_table(
            new_map.join(F.broadcast(salted_hashes), "virtual_slot", "left"),
            self.folder,
        )
        return version

    def place(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Add ``virtual_slot``, ``shard`` and in-shard ``position`` to ``measured`` records.

        For a given version, a record's slot and shard are independent of the other records.
        Positions are consecutive from 0, ordered by slot and then record hash. Each slot is split
        into 16 buckets so that no task has to process a whole slot. Existing columns with these
        names are overwritten.
        """
        slot_map = self.read(version)
        records = self._slotted(records, _get_salted_groups(slot_map))
        bucket = F.col("virtual_slot") * 16 + F.shiftright("record_hash", 60)
        counts = records.groupBy("virtual_slot", bucket.alias("section")).count()
        buckets = counts.join(F.broadcast(slot_map), "virtual_slot")
        running_count = F.sum("count").over(
            Window.partitionBy("shard").orderBy("section")
        )
        offsets = buckets.select(
            "section", "shard", (running_count - F.col("count")).alias("position")
        )
        unassigned = records.drop("shard", "position")
        assigned = unassigned.join(F.broadcast(offsets), bucket == offsets["section"])
        row_in_bucket = F.row_number().over(
            Window.partitionBy(bucket).orderBy("record_hash")
        )
        position = F.col("position") + row_in_bucket - 1
        return assigned.drop(offsets["section"]).withColumn("position", position)

    def _slotted(self, records: DataFrame, salted_groups: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` from the group hash, or from the record hash for salted groups."""
        salt_flags = F.broadcast(salted_groups.withColumn("virtual_slot", F.lit(True)))
        flagged = records.drop("virtual_slot").join(salt_flags, "group_hash", "left")
        hash_value = F.when(F.col("virtual_slot"), F.col("record_hash")).otherwise(
            F.col("group_hash")
        )
        return flagged.withColumn("virtual_slot", self._slot_of(hash_value))

    def _slot_of(self, hash_value: Column) -> Column:
        return F.pmod(hash_value, F.lit(self.slots)).cast("int")


def write_shards(records: DataFrame, folder: str) -> None:
    """Write the output of ``SlotMap.place`` to a new ``folder``, partitioned by shard."""
    sorted_records = records.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "position"
    )
    sorted_records.write.partitionBy("shard").parquet(folder)


def _get_salted_groups(slot_map: DataFrame) -> DataFrame:
    return slot_map.select(F.explode("spread").alias("group_hash"))


def _select_groups_to_salt(
    records: DataFrame, num_shards: int, previously_salted: DataFrame
) -> DataFrame:
    """Return each ``group_hash`` to salt. Only large groups qualify, so at most 50 per shard."""
    total = records.agg(F.sum("size")).first()[0] or 0
    size = F.col("size")
    groups = records.groupBy("group_hash").agg(F.sum(size).alias("size"))
    salt_flags = F.broadcast(previously_salted.withColumn("spread", F.lit(True)))
    large_groups = groups.filter(
        size > total / num_shards * _LARGE_GROUP_FRACTION
    ).join(salt_flags, "group_hash", "left")
    cumulative_size = F.sum(size).over(Window.orderBy(size, "group_hash"))
    should_salt = (
        F.col("spread") | (size > total / num_shards) | (cumulative_size > total / 2)
    )
    return (
        large_groups.withColumn("spread", should_salt)
        .filter("spread")
        .select("group_hash")
    )


def _unassign_excess_slots(
    slots: DataFrame, num_shards: int, tolerance: float
) -> DataFrame:
    """Add ``shard``, which is null for slots that need to be reassigned."""
    previous_shard = F.col("previous_shard")
    size = F.col("bytes")
    shard_window = Window.partitionBy(previous_shard)
    target_size = F.sum(size).over(Window.partitionBy()) / num_shards
    fits = (F.sum(size).over(shard_window) <= target_size * (1 + tolerance)) | (
        F.sum(size).over(shard_window.orderBy(size.desc(), "virtual_slot")) - size / 2
        <= target_size
    )
    shard = F.when((previous_shard < num_shards) & fits, previous_shard)
    return slots.withColumn(
        "shard", shard.when(size == 0, F.col("virtual_slot") % num_shards)
    )


def _assign_slots_greedily(slots: DataFrame, num_shards: int) -> DataFrame:
    """Assign each unassigned slot, largest first, to the currently least-loaded shard."""
    slot = F.struct("bytes", "virtual_slot", "previous_shard", "shard")
    slot_arrays = slots.agg(
        F.collect_list(F.when(F.isnotnull("shard"), slot)).alias("settled"),
        F.sort_array(F.collect_list(F.when(F.isnull("shard"), slot)), asc=False).alias(
            "released"
        ),
    )

    def make_load(size: Column, shard: Column) -> Column:
        return F.struct(size.alias("bytes"), shard.alias("shard"))

    def compute_initial_load(shard: Column) -> Column:
        slot_sizes = F.filter("settled", lambda slot: slot["shard"] == shard)["bytes"]
        return make_load(
            F.aggregate(slot_sizes, F.lit(0).cast("bigint"), lambda a, b: a + b), shard
        )

    def make_state(loads: Column, assignments: Column) -> Column:
        return F.struct(F.sort_array(loads).alias("loads"), assignments.alias("chosen"))

    def assign_slot(state: Column, slot: Column) -> Column:
        min_load = state["loads"][0]
        other_loads = F.slice(state["loads"], 2, num_shards)
        updated_load = make_load(min_load["bytes"] + slot["bytes"], min_load["shard"])
        assignments = F.concat(state["chosen"], F.array(min_load["shard"]))
        return make_state(F.concat(other_loads, F.array(updated_load)), assignments)

    loads = F.transform(
        F.sequence(F.lit(0), F.lit(num_shards - 1)), compute_initial_load
    )
    assignments = F.aggregate(
        "released", make_state(loads, F.array().cast("array<int>")), assign_slot
    )["chosen"]
    reassigned = F.zip_with(
        "released", assignments, lambda slot, shard: slot.withField("shard", shard)
    )
    return slot_arrays.select(F.inline(F.concat("settled", reassigned)))
