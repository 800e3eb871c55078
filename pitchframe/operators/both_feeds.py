"""Operators that combine events and tracking: scoreboard replay and feed reconciliation.

Both union the two feeds into one sequence per match and forward-fill values block by block, which
avoids range joins and windows over a whole match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.clock import MAX_FRAME_MILLIS, match_minute
from pitchframe.functions.numeric import indicator
from pitchframe.functions.teams import TEAMS
from pitchframe.operators.frames import get_frame_owners
from pitchframe.operators.rules import is_full_time, goal_progress
from pitchframe.operators.running import (
    CountSinceReset,
    RunningMax,
    LastNonNull,
    Total,
    with_running_aggregates,
)
from pitchframe.schemas import EVENT_KEY, FRAME_KEY

GOAL_FLASH_DURATION = timedelta(seconds=1.4)


def _get_scoreboard_states(events: DataFrame) -> DataFrame:
    """Return the ``board`` state after the last event of each frame in which events started."""
    aggregates = {"goal_ts": LastNonNull(F.when(actions.is_goal(), F.col("ts")))}
    for team in TEAMS:
        is_team_event = F.col("team") == team
        is_team_goal = is_team_event & actions.is_goal()
        aggregates[f"score_{team}"] = Total(indicator(is_team_goal))
        aggregates[f"shots_{team}"] = Total(
            indicator(is_team_event & actions.is_shot())
        )
        aggregates[f"streak_{team}"] = CountSinceReset(
            is_team_event & actions.is_completed(), reset=is_team_goal
        )
    event_rows = events.select(
        *EVENT_KEY, "frame_id", "ts", "team", "action_type", "outcome"
    )
    running_totals = with_running_aggregates(
        event_rows, ["match_id"], ["seq"], through=aggregates
    )
    return running_totals.groupBy(*FRAME_KEY).agg(
        F.max(F.struct("seq", *aggregates)).alias("board")
    )


def build_match_replay(
    tracking: DataFrame, events: DataFrame, rules: DataFrame
) -> DataFrame:
    """Reconstruct the scoreboard state for every tracked frame.

    Each row covers events up to ``last_seq``, the latest event that started in an earlier frame.
    """
    frames = tracking.groupBy(*FRAME_KEY, "ts", "elapsed_s").agg(
        F.min(F.when(F.col("has_ball"), F.col("player_id"))).alias("owner_id")
    )
    timeline = frames.unionByName(
        _get_scoreboard_states(events), allowMissingColumns=True
    )
    # A frame row sorts before the events that start in that frame.
    states = with_running_aggregates(
        timeline.withColumn("is_event", F.col("board").isNotNull()),
        ["match_id"],
        ["frame_id", "is_event"],
        through={"shown": RunningMax(F.col("board"))},
        lookup=rules,
    )

    def get_count(metric: str, team: str) -> Column:
        return F.coalesce(f"shown.{metric}_{team}", F.lit(0))

    panel_builders = {
        "score": lambda team: get_count("score", team),
        "shots": lambda team: get_count("shots", team),
        "progress": lambda team: goal_progress(
            F.lit(team), get_count("score", team), get_count("streak", team)
        ),
    }
    in_flash_window = F.col("ts") < F.col("shown.goal_ts") + F.lit(GOAL_FLASH_DURATION)
    return states.filter(~F.col("is_event")).select(
        *FRAME_KEY,
        match_minute(F.col("elapsed_s"), F.col("match_seconds")).alias("match_minute"),
        "owner_id",
        F.col("shown.seq").alias("last_seq"),
        *(
            build_panel(team).alias(f"{name}_{team.lower()}")
            for name, build_panel in panel_builders.items()
            for team in TEAMS
        ),
        is_full_time(get_count("score", "A"), get_count("score", "B")).alias(
            "finished"
        ),
        in_flash_window.eqNullSafe(True).alias("goal_flash"),
    )


def reconcile_transfers(tracking: DataFrame, events: DataFrame) -> DataFrame:
    """Match each tracked change of owner to the first pass or shot since the last owned frame.

    Returns one row per transfer and one per unmatched kick in a tracked frame. ``status`` reports
    the missing record or mismatched player; a null player id never counts as a mismatch. A change
    of owner across a gap in the tracking data is not treated as a transfer.
    """
    frames = get_frame_owners(tracking, clock="ts").drop("team")
    kicks = events.filter(~actions.is_carry()).select(
        *FRAME_KEY, "seq", "player_id", "receiver_id"
    )
    seq, owner_id = F.col("seq"), F.col("owner_id")
    # Frame rows have a null ``seq``, so they sort before kicks in the same frame.
    timeline = with_running_aggregates(
        frames.unionByName(kicks, allowMissingColumns=True),
        ["match_id"],
        ["frame_id", "seq"],
        before={
            "held": LastNonNull(
                F.when(owner_id.isNotNull(), F.struct("frame_id", "owner_id", "ts"))
            ),
            "tracked_frame_id": LastNonNull(F.when(seq.isNull(), F.col("frame_id"))),
        },
    )
    within_max_gap = (
        F.unix_micros("ts") - F.unix_micros("held.ts") <= MAX_FRAME_MILLIS * 1000
    )
    is_transfer = within_max_gap & (owner_id != F.col("held.owner_id"))
    transfer = F.struct(
        F.col("frame_id").alias("to_frame_id"),
        F.col("held.owner_id").alias("from_id"),
        owner_id.alias("to_id"),
    )
    status = (
        F.when(F.col("kick").isNull(), "no_event")
        .when(F.col("kick.player_id") != F.col("transfer.from_id"), "other_actor")
        .when(F.col("kick.receiver_id") != F.col("transfer.to_id"), "other_receiver")
        .otherwise("agreed")
    )
    transfers = (
        timeline.groupBy("match_id", F.col("held.frame_id").alias("from_frame_id"))
        .agg(
            F.max(F.when(is_transfer, transfer)).alias("transfer"),
            F.min(
                F.when(seq.isNotNull(), F.struct(seq, "player_id", "receiver_id"))
            ).alias("kick"),
        )
        .filter(F.col("transfer").isNotNull())
        .select(
            "match_id",
            "kick.seq",
            "from_frame_id",
            "transfer.*",
            status.alias("status"),
        )
    )
    unmatched_kicks = (
        timeline.filter(F.col("frame_id") == F.col("tracked_frame_id"))
        .join(transfers, list(EVENT_KEY), "left_anti")
        .select(*EVENT_KEY, F.lit("no_transfer").alias("status"))
    )
    return transfers.unionByName(unmatched_kicks, allowMissingColumns=True)
