"""Shot analytics: accuracy, blocks, expected goals and goal threat by zone."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.geometry import PITCH, Pitch
from pitchframe.functions.tactics import goal_probability
from pitchframe.functions.teams import opposing_team
from pitchframe.operators.frames import (
    assemble_frames,
    join_player_frames,
    closest_opponent,
    filter_to_frames,
)
from pitchframe.operators.running import LastNonNull, with_running_aggregates
from pitchframe.operators.situations import event_situations
from pitchframe.operators.spatial import find_acting_keepers
from pitchframe.schemas import EVENT_KEY, FRAME_KEY, TRACKING_KEY
from pitchframe.sources.inputs import create_local_df


def flag_shots_on_target(events: DataFrame, pitch: Pitch = PITCH) -> DataFrame:
    """Flag shots that crossed the line inside the goal mouth, regardless of recorded outcome."""
    offset = F.when(
        ~actions.has_outcome("blocked"), pitch.centre_offset(F.col("end_y"))
    )
    return (
        events.filter(actions.is_shot())
        .select(*EVENT_KEY, "team", "outcome", offset.alias("centre_offset"))
        .distinct()
        .withColumn("on_target", F.col("centre_offset") <= pitch.goal_half_width)
    )


def find_shot_blockers(events: DataFrame, tracking: DataFrame) -> DataFrame:
    """Compare each blocked shot's recorded blocker with the opponent nearest to the shooter."""
    blocked_shots = (
        events.filter(actions.has_outcome("blocked"))
        .select(
            *EVENT_KEY,
            "frame_id",
            "player_id",
            F.col("receiver_id").alias("recorded_id"),
        )
        .distinct()
    )
    return (
        join_player_frames(
            blocked_shots,
            assemble_frames(filter_to_frames(tracking, blocked_shots)),
            keep_untracked=True,
        )
        .withColumn("nearest", closest_opponent(F.col("player")))
        .select(
            *EVENT_KEY,
            "recorded_id",
            F.col("nearest.player_id").alias("nearest_id"),
            F.col("nearest.distance").alias("nearest_distance"),
            (F.col("nearest.player_id") == F.col("recorded_id")).alias("agrees"),
        )
    )


def find_wide_shot_restarts(
    events: DataFrame,
    tracking: DataFrame,
    pitch: Pitch = PITCH,
    max_flight_time: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Compare the player expected to restart play after each wide shot with the one who did.

    The restart is the first frame within ``max_flight_time`` after the shot in which the defending
    ``team`` has the ball. ``keeper_id`` is its acting keeper in that frame, and ``recorded_id`` is
    the player tracked with the ball. Both are null if no restart was tracked.
    """
    max_flight_micros = max_flight_time // timedelta(microseconds=1)
    time_bucket = F.floor(F.unix_micros("ts") / max_flight_micros)
    wide_shots = (
        events.filter(actions.is_wide())
        .select(*EVENT_KEY, "ts", opposing_team(F.col("team")).alias("team"))
        .distinct()
    )
    # A restart falls in the shot's time bucket or the next, so the range join becomes an equi-join.
    bucketed_shots = wide_shots.withColumn(
        "period", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    touches = tracking.filter("has_ball").select(
        "match_id",
        "team",
        time_bucket.alias("period"),
        F.unix_micros("ts").alias("touched"),
        F.struct("frame_id", F.col("player_id").alias("recorded_id")).alias("touch"),
    )
    restarts = (
        bucketed_shots.join(touches, ["match_id", "team", "period"])
        .filter((F.col("touched") - F.unix_micros("ts")).between(1, max_flight_micros))
        .groupBy(*EVENT_KEY, "team")
        .agg(F.min("touch").alias("touch"))
        .select(*EVENT_KEY, "team", "touch.*")
    )
    keepers = find_acting_keepers(filter_to_frames(tracking, restarts), pitch)
    restarts_with_keepers = restarts.join(keepers, [*FRAME_KEY, "team"], "left")
    return wide_shots.join(restarts_with_keepers, [*EVENT_KEY, "team"], "left").select(
        *EVENT_KEY,
        "team",
        F.col("frame_id").alias("restart_frame_id"),
        "keeper_id",
        "recorded_id",
        (F.col("keeper_id") == F.col("recorded_id")).alias("agrees"),
    )


def compute_expected_goals(
    events: DataFrame,
    tracking: DataFrame,
    roster: DataFrame,
    rules: DataFrame,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Count tracked shots and their goals, and sum their goal probabilities, per match and team."""
    shots = event_situations(
        events.filter(actions.is_shot()), tracking, roster, rules, pitch
    )
    return shots.groupBy("match_id", "team").agg(
        F.count("*").alias("shots"),
        F.count_if(actions.is_goal()).alias("goals"),
        F.sum(goal_probability()).alias("expected_goals"),
    )


def count_zone_transitions(
    events: DataFrame, tracking: DataFrame, pitch: Pitch = PITCH
) -> DataFrame:
    """Count events and goals by ``zone`` and the ``next_zone`` in which the attack continued.

    Zones are indexed from the goal under attack. ``next_zone`` is null if the attack ended or the
    next event has no valid tracked position.
    """
    x, y = F.col("x"), F.col("y")
    on_pitch_df = tracking.filter(pitch.contains(x, y))
    positions = on_pitch_df.select(*TRACKING_KEY, x, y).dropDuplicates(
        list(TRACKING_KEY)
    )
    zone = F.struct(
        pitch.cell_along(pitch.to_goal_line(F.col("team"), x)).alias("zone_x"),
        pitch.cell_across(y).alias("zone_y"),
    )
    # Order each match in reverse so that the preceding row holds the next event.
    events_with_zones = (
        events.select(
            *EVENT_KEY, "frame_id", "player_id", "team", "action_type", "outcome"
        )
        .distinct()
        .join(positions, list(TRACKING_KEY), "left")
        .select(
            "match_id",
            F.bitwise_not("seq").alias("countdown"),
            "team",
            (actions.is_carry() | actions.is_completed()).alias("keeps_ball"),
            actions.is_goal().alias("scores"),
            F.when(x.isNotNull(), zone).alias("zone"),
        )
    )
    next_event_agg = {"next": LastNonNull(F.struct("team", "zone"))}
    attack_continues = F.col("keeps_ball") & (F.col("next.team") == F.col("team"))
    return (
        with_running_aggregates(
            events_with_zones, ["match_id"], ["countdown"], before=next_event_agg
        )
        .filter(F.col("zone").isNotNull())
        .groupBy(
            "zone", F.when(attack_continues, F.col("next.zone")).alias("next_zone")
        )
        .agg(F.count("*").alias("event_count"), F.count_if("scores").alias("goals"))
    )


def compute_zone_goal_threat(
    events: DataFrame, tracking: DataFrame, pitch: Pitch = PITCH
) -> DataFrame:
    """Compute the goal probability of an attack from each zone using an absorbing Markov chain.

    Spark aggregates all events to at most one row per pair of grid cells, so the collected result
    is bounded by grid size rather than data volume. The linear system is solved exactly.
    """
    count_rows = count_zone_transitions(events, tracking, pitch).collect()
    zone_index = {
        zone: index
        for index, zone in enumerate(sorted({row.zone for row in count_rows}))
    }
    event_counts, goal_counts = np.zeros((2, len(zone_index)), dtype=np.int64)
    transition_counts = np.zeros((len(zone_index), len(zone_index)))
    for row in count_rows:
        event_counts[zone_index[row.zone]] += row.event_count
        goal_counts[zone_index[row.zone]] += row.goals
        if row.next_zone is not None:
            transition_counts[zone_index[row.zone], zone_index[row.next_zone]] = (
                row.event_count
            )

    # Zones that never lead to a goal have zero threat. Excluding them ensures a unique solution.
    reaches_goal = goal_counts > 0
    for _ in zone_index:
        reaches_goal |= transition_counts @ reaches_goal > 0
    threat = np.zeros(len(zone_index))
    threat[reaches_goal] = np.linalg.solve(
        (np.diag(event_counts) - transition_counts)[np.ix_(reaches_goal, reaches_goal)],
        goal_counts[reaches_goal],
    )

    return create_local_df(
        events.sparkSession,
        [
            (*zone, event_counts[index], goal_counts[index], threat[index])
            for zone, index in zone_index.items()
        ],
        "zone_x int, zone_y int, event_count bigint, goals bigint, threat double",
    )
