"""The live match board: score, commentary, ball owner and advice from events and tracking data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchframe.functions.geometry import PITCH, Pitch
from pitchframe.ml.predictor import Predictor
from pitchframe.operators.boards import (
    current_commentary,
    get_latest_owners,
    scoreboard_panels,
    with_last_commentary,
)
from pitchframe.operators.dataset import has_features
from pitchframe.operators.prediction_log import PLACEHOLDER_CAPTION
from pitchframe.operators.tallies import LAST_EVENT_COLUMNS, is_finished
from pitchframe.schemas import FRAME_KEY
from pitchframe.session import cached
from pitchframe.sources import versions
from pitchframe.sources.tables import BucketedTable, build_id_range_filter
from pitchframe.streaming.events import LiveMatchState
from pitchframe.streaming.feeds import counted
from pitchframe.streaming.job import Backlog, Feeds, LiveJob
from pitchframe.streaming.tracking import LiveAdvice, batch_situations, live_frames


@dataclass(frozen=True, eq=False)
class LiveBoard(LiveJob):
    """Maintains one board per match that has been set up or seen in either feed.

    Each feed has its own query and tables, so a stalled feed does not block the other. The board
    shows partial frames immediately and updates them as the remaining rows arrive. Panels and
    commentary are computed at read time and advice is refreshed on every start, so all of them
    reflect the current rules.
    """

    roster: DataFrame
    rules: DataFrame
    predictor: Predictor
    model_status: str
    pitch: Pitch = PITCH

    watermarked = ("tracking",)
    takes_any_batch = True

    @property
    def _state(self) -> LiveMatchState:
        inputs = self.rules, LAST_EVENT_COLUMNS
        return LiveMatchState(
            self.spark, self.folder, *inputs, state_buckets=self.state_buckets
        )

    @property
    def _owners(self) -> BucketedTable:
        return self.match_table("owners", precedence=["frame_id"])

    @property
    def _advice(self) -> LiveAdvice:
        inputs = self.roster, self.rules, self.predictor, self.pitch
        return LiveAdvice(
            self.spark, self.folder, *inputs, state_buckets=self.state_buckets
        )

    def _absorb_tracking(self, batch: DataFrame, _: int) -> None:
        folder = f"{self.folder}/open-frames"
        backlog = Backlog.of(batch, versions.get_current_version(self.spark, folder))
        with self._not_superseded(backlog.rows) as rows, cached(
            live_frames(rows)
        ) as frames:
            if not self._owners.exists() or not frames.isEmpty():
                self._absorb_frames(frames)
            with versions.new_version(self.spark, folder) as path:
                backlog.save(rows, path)

    @contextmanager
    def _not_superseded(self, tracking: DataFrame) -> Iterator[DataFrame]:
        """Drop rows before each match's latest frame whose ball carrier has all five features.

        That condition depends only on the carrier's own row, so later rows cannot invalidate it.
        Earlier frames can therefore never supply the latest advice or ball owner.
        """
        with cached(live_frames(tracking.filter("has_ball"))) as carriers:
            situations = batch_situations(carriers, self.roster, self.rules, self.pitch)
            scorable_by_match = situations.filter(has_features()).groupBy("match_id")
            with cached(
                scorable_by_match.agg(F.max("frame_id").alias("advised"))
            ) as latest_frames:
                # Materialize for size statistics: broadcasting a small table avoids a feed shuffle.
                latest_frames.count()
                is_current = F.col("advised").isNull() | (
                    F.col("frame_id") >= F.col("advised")
                )
                rows = tracking.join(latest_frames, "match_id", "left").filter(
                    is_current
                )
                with cached(rows.select(*tracking.columns)) as current_rows:
                    yield current_rows

    def _absorb_frames(self, frames: DataFrame) -> None:
        self._advice.absorb(frames)
        tracking = frames.select(*FRAME_KEY, F.inline("players"))
        roster = self.roster.filter(build_id_range_filter(tracking, "player_id"))
        self._owners.upsert(get_latest_owners(tracking, roster))

    def writers(self, feeds: Feeds) -> dict[str, DataStreamWriter]:
        return {
            **self._state.writers(feeds),
            "tracking": feeds["tracking"].writeStream.foreachBatch(
                self._absorb_tracking
            ),
        }

    def start(self, feeds: Feeds, **trigger: str | bool) -> list[StreamingQuery]:
        self._advice.refresh()
        return super().start(feeds, **trigger)

    def result(self) -> DataFrame:
        return self._boards(self._owners.read(), self._advice.result())

    def result_at_end(self, recordings: Feeds) -> DataFrame:
        # Only future-dated rows are still pending, and they are all newer than the latest advice.
        recent_rows = self._advice.since_last_advice(recordings["tracking"])
        owners = self._owners.read_after(
            get_latest_owners(counted(recent_rows), self.roster)
        )
        return self._boards(owners, self._advice.result_at_end(recordings))

    def _boards(self, owners: DataFrame, advice: DataFrame) -> DataFrame:
        totals = self._state.totals(idle_matches=True)
        matches = totals.join(owners.drop("frame_id"), "match_id", "full")
        return (
            with_last_commentary(matches, self.roster)
            .join(advice, "match_id", "left")
            .select(
                "match_id",
                *scoreboard_panels(),
                F.coalesce("recommended_strategy", F.lit(PLACEHOLDER_CAPTION)).alias(
                    "advice_text"
                ),
                current_commentary().alias("commentary"),
                F.lit(self.model_status).alias("model_status"),
                is_finished().alias("finished"),
            )
        )
