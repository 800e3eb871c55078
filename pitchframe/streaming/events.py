"""Streaming jobs that consume the event feed."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchframe.functions import actions
from pitchframe.functions.numeric import indicator
from pitchframe.ml.evaluation import CONFUSION, confusion_counts, confusion_rates, named
from pitchframe.operators.running import BLOCK_COL, MEMBERS_COL, block_of
from pitchframe.operators.tallies import (
    pack_event_blocks,
    compute_match_totals,
    aggregate_event_blocks,
    compute_team_states,
)
from pitchframe.schemas import EVENT_KEY, FRAME_KEY
from pitchframe.session import overridden
from pitchframe.sources import files, versions
from pitchframe.sources.tables import BucketedTable
from pitchframe.streaming.feeds import WATERMARK_DELAY, counted, each_once
from pitchframe.streaming.job import (
    Feeds,
    LiveJob,
    TimeSeriesTable,
    WindowedJob,
    foreach_batch_writer,
    is_after,
)

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in CONFUSION)
_HOURLY_SCHEMA = f"hour_start timestamp, {_COUNTS_SCHEMA}, pass_accuracy double"

_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass(frozen=True, eq=False)
class LiveMatchState(LiveJob):
    """Maintains both teams' score, progress and statistics, accepting arbitrarily late events.

    With no lateness limit, the query is stateless. A table stores each team's events in blocks
    alongside their aggregates, so row size is bounded and a late event recomputes only one block.
    ``rules`` are applied at read time and do not affect stored data, so after a restart with new
    rules they apply even to matches with no new events. ``details`` lists the extra columns to
    retain for each event.
    """

    rules: DataFrame
    details: Sequence[str] = ()

    takes_any_batch = True

    @property
    def table(self) -> BucketedTable:
        return self.match_table(
            "state", ["match_id", "team", BLOCK_COL], placed_by=["match_id", BLOCK_COL]
        )

    def absorb(self, events: DataFrame) -> None:
        """Re-aggregate the blocks affected by ``events``. Duplicate events have no effect."""
        table = self.table
        if table.exists():
            block_keys = events.withColumn(BLOCK_COL, block_of("seq")).select(
                *table.keys
            )
            blocks = table.read(near=block_keys).join(
                block_keys.distinct(), table.keys, "left_semi"
            )
            existing_events = blocks.select("match_id", "team", F.inline(MEMBERS_COL))
            events = events.select(*existing_events.columns).union(existing_events)
        table.upsert(
            aggregate_event_blocks(pack_event_blocks(events, self.details), MEMBERS_COL)
        )

    def writers(self, feeds: Feeds) -> dict[str, DataStreamWriter]:
        return {
            "state": foreach_batch_writer(
                feeds["match_events"], lambda batch, _: self.absorb(batch)
            )
        }

    def totals(self, idle_matches: bool = False) -> DataFrame:
        """Return the current match totals, reading only the block aggregates, not the events."""
        return compute_match_totals(
            self.table.read().drop(MEMBERS_COL), self.rules, idle_matches
        )

    def result(self) -> DataFrame:
        return compute_team_states(self.totals())


@dataclass(frozen=True, eq=False)
class TeamActivity(WindowedJob):
    """Appends each team's event counts for every sliding window in which it has events."""

    length: str = "30 seconds"
    slide: str = "10 seconds"

    watermarked = ("match_events",)
    window_start = "window_start"

    def rows(self, feeds: Feeds) -> DataFrame:
        counts = {
            "event_count": F.count("*"),
            "passes_completed": F.count_if(actions.is_completed()),
            "shots": F.count_if(actions.is_shot()),
            "goals": F.count_if(actions.is_goal()),
            "turnovers": F.count_if(actions.is_turnover()),
        }
        return (
            each_once(
                counted(feeds["match_events"]),
                *EVENT_KEY,
                "team",
                "action_type",
                "outcome",
            )
            .groupBy("match_id", "team", F.window("ts", self.length, self.slide))
            .agg(*named(counts))
            .select(
                "match_id", "team", F.col("window.start").alias("window_start"), *counts
            )
        )


@dataclass(frozen=True, eq=False)
class PassAccuracy(WindowedJob):
    """Appends an hourly confusion matrix of displayed pass probabilities against pass outcomes.

    A prediction is joined to a pass if they share a frame key and their timestamps are within
    ``tolerance``, which also bounds how long either side is buffered.

    A stream-stream join would write every row to the state store, only to evict nearly all of them
    again. Instead, each micro-batch uses a batch join. It saves its hourly counts for the next
    batch, along with the last few minutes of rows, which may still get a duplicate or a join match.
    """

    tolerance: timedelta = timedelta(minutes=1)

    watermarked = ("prediction_log", "match_events")
    window_start = "hour_start"

    @property
    def lookback(self) -> timedelta:
        return self.tolerance

    @property
    def table(self) -> TimeSeriesTable:
        return TimeSeriesTable(
            self.spark, f"{self.folder}/hours", _HOURLY_SCHEMA, ["hour_start"]
        )

    @property
    def carried(self) -> str:
        """The folder for state carried between micro-batches, with one version per batch."""
        return f"{self.folder}/carried"

    def rows(self, feeds: Feeds) -> DataFrame:
        probability = F.col("pass_success_probability")
        predictions = counted(feeds["prediction_log"], probability.isNotNull())
        unique_predictions = each_once(predictions, *FRAME_KEY, probability)
        resolved_passes = counted(feeds["match_events"], actions.is_resolved_pass())
        passes = each_once(resolved_passes, *EVENT_KEY, "frame_id", "outcome")
        ts, tolerance = F.col("ts"), F.lit(self.tolerance)
        metrics = _with_accuracy(
            confusion_counts(probability, indicator(actions.is_completed()))
        )
        return (
            passes.join(
                unique_predictions.withColumnRenamed("ts", "shown_at"), list(FRAME_KEY)
            )
            .filter(F.col("shown_at").between(ts - tolerance, ts + tolerance))
            .groupBy(F.window("ts", "1 hour"))
            .agg(*named(metrics))
            .select(F.col("window.start").alias("hour_start"), *metrics)
        )

    def writers(self, feeds: Feeds) -> dict[str, DataStreamWriter]:
        def tag_feed(feed: str, *columns: str) -> DataFrame:
            projected = feeds[feed].select(*FRAME_KEY, "ts", "received_at", *columns)
            return projected.withColumn("feed", F.lit(feed))

        predictions = tag_feed("prediction_log", "pass_success_probability")
        events = tag_feed("match_events", "seq", "outcome")
        combined = predictions.unionByName(events, allowMissingColumns=True)
        return {"hours": foreach_batch_writer(combined, self._absorb)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts = F.col("ts")
        tolerance = F.lit(self.tolerance)
        is_pass = F.col("feed") == "match_events"
        is_relevant = (
            actions.is_resolved_pass() | F.col("pass_success_probability").isNotNull()
        )
        rows = counted(batch, is_relevant)
        max_ts_by_feed = {}
        open_hours = None
        if state := versions.get_current_version(spark, self.carried):
            last_batch_id, max_ts_by_feed = json.loads(
                files.read_bytes(spark, f"{state.path}/progress.json")
            )
            # The state version is committed last, so the batch that wrote it was fully processed.
            if last_batch_id == batch_id:
                return
            prev_watermark = self._watermark(max_ts_by_feed)
            pending_rows = spark.read.schema(batch.schema).parquet(
                f"{state.path}/waiting"
            )
            rows = rows.filter(is_after(ts, prev_watermark)).union(pending_rows)
            open_hours = self._hours_in(state.path).filter(
                self._is_open(prev_watermark)
            )
        for feed, max_ts in (
            batch.groupBy("feed").agg(F.max(F.unix_micros(ts))).dropna().collect()
        ):
            max_ts_by_feed[feed] = max(max_ts, max_ts_by_feed.get(feed, max_ts))
        watermark = self._watermark(max_ts_by_feed)

        # A pass is buffered for one tolerance to catch later predictions. It also needs those up to
        # one tolerance earlier, so predictions are buffered twice as long.
        is_pending = is_after(
            ts + F.when(is_pass, tolerance).otherwise(tolerance * 2), watermark
        )
        ready = {
            "match_events": rows.filter(is_pass & ~is_pending),
            "prediction_log": rows.filter(~is_pass),
        }
        with versions.new_version(spark, self.carried) as path:
            # Hash join partitions up to the advisory size. Larger ones use sort-merge and can spill.
            with overridden(
                spark, _HASH_JOIN_THRESHOLD_KEY, spark.conf.get(_PARTITION_SIZE_KEY)
            ):
                _aggregate_hourly_counts(self.rows(ready), open_hours).write.parquet(
                    f"{path}/hours"
                )
            closed_hours = self._hours_in(path).filter(~self._is_open(watermark))
            self.table.merge(closed_hours.withColumn("ts", F.col("hour_start")))
            rows.filter(is_pending).distinct().write.parquet(f"{path}/waiting")
            progress = json.dumps([batch_id, max_ts_by_feed]).encode()
            files.write_bytes(spark, f"{path}/progress.json", progress)

    def _watermark(self, max_ts_by_feed: Mapping[str, int]) -> int | None:
        """Return the slower feed's watermark, or ``None`` until both feeds have data."""
        if len(max_ts_by_feed) < len(self.watermarked):
            return None
        return min(max_ts_by_feed.values()) - WATERMARK_DELAY // timedelta(
            microseconds=1
        )

    def _is_open(self, watermark: int | None) -> Column:
        """Check whether a pass in the hourly window may still arrive or be pending."""
        hour_end = F.col("hour_start") + F.lit(timedelta(hours=1))
        return is_after(hour_end + F.lit(self.tolerance), watermark)

    def _hours_in(self, path: str) -> DataFrame:
        return self.spark.read.schema(_HOURLY_SCHEMA).parquet(f"{path}/hours")


def _with_accuracy(counts: Mapping[str, Column]) -> dict[str, Column]:
    return {**counts, "pass_accuracy": confusion_rates(counts)["pass_accuracy"]}


def _aggregate_hourly_counts(
    counts: DataFrame, prev_counts: DataFrame | None
) -> DataFrame:
    """Add any ``prev_counts`` to ``counts`` by hour and recompute the accuracy."""
    if prev_counts is None:
        return counts
    totals = _with_accuracy({name: F.sum(name) for name in CONFUSION})
    return counts.union(prev_counts).groupBy("hour_start").agg(*named(totals))
