"""Incrementally load raw feeds into validated history tables, in batches of a few arrival days.

Every table is merged by key, so loads are idempotent and can be rerun after an interruption.
Rows are partitioned by UTC event date, regardless of how late they arrive.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.clock import is_on_time, to_utc_date
from pitchframe.functions.geometry import PITCH, Pitch, has_coordinates
from pitchframe.functions.tactics import FULL_STAMINA
from pitchframe.operators.joins import join_optional
from pitchframe.schemas import EVENT_KEY, FRAME_KEY, TABLES, TRACKING_KEY
from pitchframe.session import cached
from pitchframe.sources import versions
from pitchframe.sources.tables import HistoryTable, merge_table, read_table

TRACKING_QUARANTINE_REASONS = ("no_position", "off_pitch", "bad_stamina")

# Each batch is cached while it is merged into the tables, so large feeds need more batches.
_ROWS_PER_CORE = 10_000_000


@dataclass(frozen=True, eq=False)
class FeedStore(ABC):
    """Storage for a feed's history, quarantine, delivery ledger and daily row counts."""

    spark: SparkSession
    folder: str

    feed_table: ClassVar[str]
    row_key: ClassVar[tuple[str, ...]]
    ledger_key: ClassVar[tuple[str, ...]]

    @property
    def history(self) -> HistoryTable:
        return self._by_day("history", TABLES[self.feed_table])

    @property
    def quarantine(self) -> HistoryTable:
        return self._by_day("quarantine", f"{TABLES[self.feed_table]}, reason string")

    @abstractmethod
    def with_reason(self, df: DataFrame) -> DataFrame:
        """Add a quarantine ``reason`` column, which is null for valid rows."""

    def load(self, feed: DataFrame, first_day: date, last_day: date) -> None:
        """Load rows received on the given UTC days. Existing rows keep their original status."""
        start = datetime.combine(first_day, time(), UTC)
        end = datetime.combine(last_day + timedelta(1), time(), UTC)
        batch_df = feed.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )

        history = self.history
        quarantine = self.quarantine
        ledger = self._ledger
        is_valid = F.col("reason").isNull()
        with cached(self.with_reason(batch_df)) as received_df:
            dated_df = received_df.select(
                "*", to_utc_date("ts").alias("day"), _received_day()
            )
            extents = (
                history.extent(is_valid),
                quarantine.extent(~is_valid),
                ledger.extent(),
            )
            valid_extent, invalid_extent, ledger_extent = dated_df.agg(*extents).first()

            valid_df = _deduplicate_by_first_arrival(
                received_df.filter(is_valid).drop("reason")
            )
            invalid_df = _deduplicate_by_first_arrival(received_df.filter(~is_valid))
            # Check the history before merging into it, to avoid reading the whole batch back.
            invalid_df = quarantine.absent_from([history], invalid_df, invalid_extent)
            conflict_candidates = dated_df.filter(
                ~is_valid | F.col("day").isin(invalid_extent.partitions)
            )
            invalid_df = invalid_df.join(
                self._disputed_keys(conflict_candidates),
                list(self.row_key),
                "left_anti",
            )
            history.merge(valid_df, unless_in=[quarantine], extent=valid_extent)
            quarantine.merge(invalid_df, extent=invalid_extent)

            daily_groups = dated_df.groupBy("received_day", *self.ledger_key)
            ledger.merge(
                daily_groups.agg(F.count("*").alias("deliveries")), extent=ledger_extent
            )
            # Write the daily counts last, so a matching count means the day is fully loaded.
            merge_table(
                _count_rows_per_day(received_df), self._loaded_days, ["received_day"]
            )

    def catch_up(self, feed: DataFrame, num_batches: int = 2) -> None:
        """Backfill days not yet fully loaded, in roughly ``num_batches`` batches or more."""
        pending_df = _count_rows_per_day(feed)
        if versions.get_current_version(self.spark, self._loaded_days):
            pending_df = pending_df.subtract(read_table(self.spark, self._loaded_days))
        counts_by_day = dict(sorted(pending_df.collect()))
        rows_per_batch = self.spark.sparkContext.defaultParallelism * _ROWS_PER_CORE
        num_batches = max(
            num_batches, math.ceil(sum(counts_by_day.values()) / rows_per_batch)
        )
        for batch_days in batched(
            counts_by_day, max(1, math.ceil(len(counts_by_day) / num_batches))
        ):
            self.load(feed, batch_days[0], batch_days[-1])

    def _disputed_keys(self, df: DataFrame) -> DataFrame:
        """Return keys with both a valid and an invalid row. The valid row takes precedence."""
        is_valid = F.col("reason").isNull()
        has_conflict = (F.bool_or(is_valid) & F.bool_or(~is_valid)).alias("mixed")
        return df.groupBy(*self.row_key).agg(has_conflict).filter("mixed").drop("mixed")

    def _by_day(self, name: str, columns_ddl: str) -> HistoryTable:
        schema = f"{columns_ddl}, day date"
        return HistoryTable(
            self.spark, f"{self.folder}/{name}", schema, self.row_key, "day"
        )

    @property
    def _ledger(self) -> HistoryTable:
        """Counts of delivered rows. Reloading a day with new rows appends a higher count."""
        count_columns = (*self.ledger_key, "deliveries")
        schema = ", ".join(
            ["received_day date", *(f"{name} bigint" for name in count_columns)]
        )
        table_dir = f"{self.folder}/deliveries"
        keys = ("received_day", *count_columns)
        return HistoryTable(self.spark, table_dir, schema, keys, "received_day")

    @property
    def _loaded_days(self) -> str:
        return f"{self.folder}/loaded-days"

    def _deliveries(self, *group_keys: str) -> DataFrame:
        """Return the number of loaded ``deliveries`` per group, including duplicates."""
        daily_groups = self._ledger.read().groupBy("received_day", *self.ledger_key)
        latest_counts = daily_groups.agg(F.max("deliveries").alias("deliveries"))
        return latest_counts.groupBy(*group_keys).agg(
            F.sum("deliveries").alias("deliveries")
        )


def _deduplicate_by_first_arrival(df: DataFrame) -> DataFrame:
    """Deduplicate, keeping the earliest ``received_at``, and add the ``day`` partition column."""
    dedup_columns = [name for name in df.columns if name != "received_at"]
    deduplicated_df = df.groupBy(*dedup_columns).agg(
        F.min("received_at").alias("received_at")
    )
    return deduplicated_df.withColumn("day", to_utc_date("ts"))


def _received_day() -> Column:
    return to_utc_date("received_at").alias("received_day")


def _count_rows_per_day(feed: DataFrame) -> DataFrame:
    return feed.groupBy(_received_day()).count()


@dataclass(frozen=True, eq=False)
class TrackingStore(FeedStore):
    """Storage for the tracking feed.

    Invalid rows are quarantined with the first matching reason in
    ``TRACKING_QUARANTINE_REASONS``. Null stamina is valid.
    """

    pitch: Pitch = PITCH

    feed_table = "tracking"
    row_key = TRACKING_KEY
    ledger_key = ("match_id",)

    def with_reason(self, df: DataFrame) -> DataFrame:
        reason = (
            F.when(~has_coordinates(F.struct("x", "y")), "no_position")
            .when(~self.pitch.contains(F.col("x"), F.col("y")), "off_pitch")
            .when(~F.col("stamina").between(0, FULL_STAMINA), "bad_stamina")
        )
        return df.withColumn("reason", reason)

    def report(self) -> DataFrame:
        """Return per-match counts of delivered, duplicate, quarantined, stored and late rows."""
        is_valid = F.col("reason").isNull()
        status_conditions = {
            f"{reason}_rows": F.col("reason") == reason
            for reason in TRACKING_QUARANTINE_REASONS
        }
        status_conditions["stored_rows"] = is_valid
        match_counts = (
            self.history.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy(*FRAME_KEY)
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in status_conditions.items()
                ),
                F.count_if(is_valid & ~is_on_time()).alias("late_rows"),
            )
            .groupBy("match_id")
            .agg(
                *(F.sum(name).alias(name) for name in status_conditions),
                F.count_if(F.col("stored_rows") > 0).alias("stored_frames"),
                F.sum("late_rows").alias("late_rows"),
            )
        )
        return match_counts.join(self._deliveries("match_id"), "match_id").select(
            "match_id",
            F.col("deliveries").alias("delivered_rows"),
            (F.col("deliveries") - sum(map(F.col, status_conditions))).alias(
                "repeated_rows"
            ),
            *match_counts.columns[1:],
        )


@dataclass(frozen=True, eq=False)
class EventStore(FeedStore):
    """Storage for the match event feed.

    Events with missing fields or that contradict the ``roster`` are quarantined with the first
    matching reason.
    """

    roster: DataFrame

    feed_table = "match_events"
    row_key = EVENT_KEY
    ledger_key = EVENT_KEY

    def with_reason(self, df: DataFrame) -> DataFrame:
        team = F.col("team")
        receiver_team = F.col("receiver_team")
        is_teammate = (receiver_team == team) & (
            F.col("receiver_id") != F.col("player_id")
        )
        is_valid_receiver = (
            F.when(actions.is_completed(), is_teammate)
            .when(actions.is_turnover(), receiver_team != team)
            .otherwise(True)
        )
        reason = (
            F.when(~F.col("actor_team").eqNullSafe(team), "unknown_actor")
            .when(~actions.is_carry() & F.col("outcome").isNull(), "no_outcome")
            .when(~is_valid_receiver.eqNullSafe(True), "bad_receiver")
            .when(
                actions.has_outcome("goal", "wide") & F.col("end_y").isNull(),
                "no_end_y",
            )
        )
        player_teams = self.roster.select("player_id", "team")
        receivers = player_teams.toDF("receiver_id", "receiver_team")
        return (
            df.join(player_teams.toDF("player_id", "actor_team"), "player_id", "left")
            .transform(join_optional, receivers, "receiver_id", EVENT_KEY)
            .select(*df.columns, reason.alias("reason"))
        )

    def report(self) -> DataFrame:
        """Return every loaded event with its event date, status and delivery count."""
        status = F.coalesce("reason", F.lit("ok"))
        return (
            self.history.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .select(*EVENT_KEY, F.col("day").alias("event_day"), status.alias("status"))
            .join(self._deliveries(*EVENT_KEY), list(EVENT_KEY))
        )
