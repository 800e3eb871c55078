"""Streaming jobs that sessionize tracking rows into possession spells and low-stamina episodes."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchframe.functions.clock import MAX_FRAME_MILLIS
from pitchframe.functions.numeric import all_of
from pitchframe.functions.tactics import is_exhausted
from pitchframe.operators.frames import get_frame_owners
from pitchframe.operators.running import RunNumber, with_running_aggregates
from pitchframe.schemas import TRACKING_KEY
from pitchframe.session import cached
from pitchframe.sources import files, versions
from pitchframe.streaming.feeds import counted, each_once
from pitchframe.streaming.job import Backlog, Feeds, LiveJob, TimeSeriesTable, is_after


@dataclass(frozen=True, eq=False)
class SessionizationJob(LiveJob):
    """Groups rows at most ``gap`` apart into sessions (spells) and writes each once it is final.

    Rows are buffered in a ``Backlog`` until they are final. Each micro-batch merges them with the
    previous batch's open sessions, block by block, so even a long recording of a single player
    and match is distributed across the cluster. No sessions remain open for idle matches.
    """

    gap: timedelta

    watermarked = ("tracking",)
    takes_any_batch = True

    # The output schema, the partition keys, and the columns that end a session when they change.
    schema: ClassVar[str]
    sequence: ClassVar[tuple[str, ...]]
    constant: ClassVar[tuple[str, ...]] = ()
    # Columns read from the feed in addition to the key and timestamps.
    measured: ClassVar[tuple[str, ...]]

    def wanted(self) -> Column:
        """Return a predicate for the feed rows that can affect a session."""
        return F.lit(True)

    @abstractmethod
    def moments(self, tracking_df: DataFrame) -> DataFrame:
        """Return deduplicated events with their ``frame_id``, ``ts`` and per-row ``totals``."""

    @abstractmethod
    def totals(self) -> dict[str, Column]:
        """Return the aggregate expressions that merge the metrics of adjacent session segments."""

    @property
    def table(self) -> TimeSeriesTable:
        keys = [*self.sequence, "first_frame_id"]
        return TimeSeriesTable(self.spark, f"{self.folder}/spells", self.schema, keys)

    @property
    def open_spells(self) -> str:
        """The state directory for open sessions, with one version per micro-batch."""
        return f"{self.folder}/open-spells"

    def spells(
        self, events_df: DataFrame, state: versions.Version | None = None
    ) -> DataFrame:
        """Sessionize ``events_df`` together with the open sessions saved in ``state``."""
        segments_df = events_df.select(
            *self.sequence,
            *self.constant,
            *self.totals(),
            *(
                F.col("frame_id").alias(name)
                for name in ("first_frame_id", "last_frame_id")
            ),
            *(
                F.unix_micros("ts").alias(name)
                for name in ("first_micros", "last_micros")
            ),
        )
        if state:
            segments_df = segments_df.union(
                self.spark.read.schema(segments_df.schema).parquet(state.path)
            )

        def is_same_session(previous: Column, current: Column) -> Column:
            within_gap = (
                current["first_micros"] - previous["last_micros"] <= self._gap_micros
            )
            return all_of(
                [
                    within_gap,
                    *(
                        previous[name].eqNullSafe(current[name])
                        for name in self.constant
                    ),
                ]
            )

        session_number = RunNumber(
            F.struct(*self.constant, "first_micros", "last_micros"), is_same_session
        )
        return (
            with_running_aggregates(
                segments_df,
                self.sequence,
                ["first_frame_id"],
                through={"spell_no": session_number},
            )
            .groupBy(*self.sequence, "spell_no", *self.constant)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("first_frame_id", "first_micros")
                ),
                *(F.max(name).alias(name) for name in ("last_frame_id", "last_micros")),
                *(agg_expr.alias(name) for name, agg_expr in self.totals().items()),
            )
            .select(*segments_df.columns)
        )

    @property
    def _gap_micros(self) -> int:
        return self.gap // timedelta(microseconds=1)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        state = versions.get_current_version(self.spark, self.open_spells)
        # Open sessions are written last, so their marker means the batch was fully processed.
        if state and files.exists(self.spark, f"{state.path}/_batch-{batch_id}"):
            return
        ended_at = F.timestamp_micros("last_micros")
        backlog = Backlog.of(batch_df, state)
        expires_at = F.timestamp_micros(F.col("last_micros") + self._gap_micros)
        is_open = is_after(expires_at, backlog.watermark)
        with cached(self.spells(self.moments(backlog.final()), state)) as sessions_df:
            self.table.merge(sessions_df.filter(~is_open).withColumn("ts", ended_at))
            with versions.new_version(self.spark, self.open_spells) as path:
                sessions_df.filter(is_open).write.parquet(path)
                backlog.save(backlog.rows.filter(self.wanted()), path)
                files.write_bytes(self.spark, f"{path}/_batch-{batch_id}", b"")

    def writers(self, feeds: Feeds) -> dict[str, DataStreamWriter]:
        tracking_df = feeds["tracking"].select(
            *TRACKING_KEY, "ts", "received_at", *self.measured
        )
        return {"spells": tracking_df.writeStream.foreachBatch(self._absorb)}

    def result(self) -> DataFrame:
        return self.table.read()

    def result_at_end(self, recordings: Feeds) -> DataFrame:
        written_df = self.result()
        state = versions.get_current_version(self.spark, self.open_spells)
        last_open_micros = (
            self.spark.read.parquet(state.path).agg(F.max("last_micros")).first()[0]
        )
        last_written_micros = self.table.last_micros()
        is_unprocessed = is_after(F.col("ts"), last_open_micros) & is_after(
            F.col("ts"), last_written_micros
        )
        remaining_df = self.spells(
            self.moments(recordings["tracking"].filter(is_unprocessed)), state
        )
        return written_df.union(
            self.provisional(remaining_df.select(*written_df.columns))
        )


@dataclass(frozen=True, eq=False)
class LivePossession(SessionizationJob):
    """Writes one row per spell of player possession or loose ball. A recording gap ends a spell."""

    gap: timedelta = timedelta(milliseconds=MAX_FRAME_MILLIS)

    schema = (
        "match_id bigint, first_frame_id bigint, last_frame_id bigint, owner_id bigint, "
        "team string, frame_count bigint"
    )
    sequence = ("match_id",)
    constant = ("owner_id", "team")
    measured = ("team", "has_ball")

    def moments(self, tracking_df: DataFrame) -> DataFrame:
        owners_df = get_frame_owners(counted(tracking_df), clock="ts")
        return owners_df.withColumn("frame_count", F.lit(1).cast("bigint"))

    def totals(self) -> dict[str, Column]:
        return {"frame_count": F.sum("frame_count")}


@dataclass(frozen=True, eq=False)
class LowStaminaAlerts(SessionizationJob):
    """Writes one alert per episode of exhaustion: a player's low readings at most ``gap`` apart."""

    gap: timedelta = timedelta(seconds=5)

    schema = (
        "match_id bigint, player_id bigint, first_frame_id bigint, last_frame_id bigint, "
        "readings bigint, min_stamina double"
    )
    sequence = ("match_id", "player_id")
    measured = ("stamina",)

    def wanted(self) -> Column:
        return is_exhausted(F.col("stamina"))

    def moments(self, tracking_df: DataFrame) -> DataFrame:
        low_stamina_df = counted(tracking_df, self.wanted())
        metrics = {"readings": F.lit(1).cast("bigint"), "min_stamina": F.col("stamina")}
        return each_once(low_stamina_df, *TRACKING_KEY, "stamina").withColumns(metrics)

    def totals(self) -> dict[str, Column]:
        return {"readings": F.sum("readings"), "min_stamina": F.min("min_stamina")}
