"""Possession spells, team possession share and possession chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.clock import MAX_FRAME_MILLIS, seconds_to_millis
from pitchframe.operators.frames import get_frame_owners
from pitchframe.operators.running import LastNonNull, RunNumber, with_running_aggregates
from pitchframe.schemas import EVENT_KEY

CHAIN_ENDING_OUTCOMES = ("goal", "wide", "blocked", "intercepted")


def build_possession_spells(tracking: DataFrame) -> DataFrame:
    """Group a match's consecutive frames with the same owner, or none, into numbered spells."""
    spell_no = RunNumber(
        F.struct("owner_id"),
        lambda prev, curr: prev["owner_id"].eqNullSafe(curr["owner_id"]),
    )
    frames = with_running_aggregates(
        get_frame_owners(tracking),
        ["match_id"],
        ["frame_id"],
        through={"spell_no": spell_no},
    )
    return frames.groupBy("match_id", "spell_no", "owner_id", "team").agg(
        F.min("frame_id").alias("first_frame_id"),
        F.max("frame_id").alias("last_frame_id"),
        F.count("*").alias("frame_count"),
        (F.max("elapsed_s") - F.min("elapsed_s")).alias("duration_s"),
    )


def get_frame_durations(tracking: DataFrame) -> DataFrame:
    """Return frame owners with ``millis`` since the previous frame, or 0 for a match's first."""
    elapsed_millis = seconds_to_millis(F.col("elapsed_s"))
    frames = with_running_aggregates(
        get_frame_owners(tracking),
        ["match_id"],
        ["frame_id"],
        before={"previous": LastNonNull(elapsed_millis)},
    )
    return frames.withColumn(
        "millis", elapsed_millis - F.coalesce("previous", elapsed_millis)
    ).drop("previous")


def compute_possession_share(tracking: DataFrame) -> DataFrame:
    """Compute each team's seconds of possession per match, excluding gaps in the tracking data."""

    def sum_seconds(team: str | None) -> Column:
        is_counted = F.col("team").eqNullSafe(team) & (
            F.col("millis") <= MAX_FRAME_MILLIS
        )
        return F.sum(F.when(is_counted, F.col("millis")).otherwise(0)) / 1000.0

    return (
        get_frame_durations(tracking)
        .groupBy("match_id")
        .agg(
            sum_seconds("A").alias("seconds_a"),
            sum_seconds("B").alias("seconds_b"),
            sum_seconds(None).alias("seconds_loose"),
        )
        .withColumn(
            "share_a",
            F.try_divide("seconds_a", F.col("seconds_a") + F.col("seconds_b")),
        )
    )


def build_possession_chains(events: DataFrame) -> DataFrame:
    """Split each match into chains that end with a shot, an interception or a change of team."""
    chain_fields = F.struct(
        "team", (actions.is_shot() | actions.has_outcome("intercepted")).alias("closes")
    )
    chain_no = RunNumber(
        chain_fields,
        lambda prev, curr: (prev["team"] == curr["team"]) & ~prev["closes"],
    )
    chained_events = with_running_aggregates(
        events.select(
            *EVENT_KEY, "team", "player_id", "action_type", "outcome", "elapsed_s"
        ),
        ["match_id"],
        ["seq"],
        through={"chain_no": chain_no},
    )
    # Each of these outcomes ends its chain, so it can only occur on the chain's last event.
    endings = (
        F.when(F.bool_or(actions.has_outcome(outcome)), outcome)
        for outcome in CHAIN_ENDING_OUTCOMES
    )
    return chained_events.groupBy("match_id", "chain_no", "team").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("event_count"),
        F.count_if(actions.is_completed()).alias("passes_completed"),
        F.count_distinct("player_id").alias("player_count"),
        (F.max_by("elapsed_s", "seq") - F.min_by("elapsed_s", "seq")).alias(
            "duration_s"
        ),
        F.coalesce(*endings, F.lit("open")).alias("ending"),
    )
