"""Spatial analytics: pressure, marking, pass options, acting keepers and heatmaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.geometry import PITCH, Pitch, has_coordinates, lerp
from pitchframe.functions.teams import attack_direction
from pitchframe.operators.frames import (
    assemble_frames,
    closest_opponent,
    explode_carriers,
    explode_players,
    pressing_opponent_count,
    teammates,
)
from pitchframe.schemas import FRAME_KEY, TRACKING_KEY

# Fraction of a pass's length at which it is most easily intercepted.
INTERCEPTION_FRACTION = 0.55

# The interception point is computed, so equal distances to it can differ by floating-point error.
_TIE_TOLERANCE = 1e-9

_KEEPER_KEY = (*FRAME_KEY, "team")


def nearby_defenders(tracking: DataFrame, pitch: Pitch = PITCH) -> DataFrame:
    """Count the opponents within the press radius for each player and frame."""
    players = explode_players(assemble_frames(tracking))
    return players.select(
        *TRACKING_KEY, pressing_opponent_count(pitch).alias("nearby_defenders")
    )


def find_nearest_opponents(tracking: DataFrame) -> DataFrame:
    """Return the nearest opponent and their distance for each player and frame."""
    return (
        explode_players(assemble_frames(tracking))
        .withColumn("nearest", closest_opponent(F.col("player")))
        .select(
            *TRACKING_KEY,
            F.col("nearest.player_id").alias("opponent_id"),
            F.col("nearest.distance").alias("opponent_distance"),
        )
    )


def _forward_gain(receiver: Column) -> Column:
    return (receiver["x"] - F.col("player.x")) * attack_direction(F.col("player.team"))


def _explode_pass_options(tracking: DataFrame, pitch: Pitch) -> DataFrame:
    """Return one row per carrier and forward ``receiver``, falling back to all teammates."""
    positions = tracking.filter(has_coordinates(F.struct("x", "y")))
    forward_teammates = F.filter(
        "teammates", lambda teammate: _forward_gain(teammate) > -pitch.level_margin
    )
    receivers = F.when(F.col("is_fallback"), F.col("teammates")).otherwise(
        F.col("forward")
    )
    return (
        explode_carriers(assemble_frames(positions, player_columns=["has_ball"]))
        .withColumn("teammates", teammates())
        .withColumn("forward", forward_teammates)
        .withColumn("is_fallback", F.size("forward") == 0)
        .withColumn("receiver", F.explode(receivers))
        .withColumn("receiver_id", F.col("receiver.player_id"))
    )


def find_pass_options(tracking: DataFrame, pitch: Pitch = PITCH) -> DataFrame:
    """Return each carrier's possible receivers and the forward distance each pass would gain."""
    return _explode_pass_options(tracking, pitch).select(
        *TRACKING_KEY,
        "receiver_id",
        _forward_gain(F.col("receiver")).alias("advance"),
        "is_fallback",
    )


def find_likely_interceptors(
    tracking: DataFrame, pitch: Pitch = PITCH, fraction: float = INTERCEPTION_FRACTION
) -> DataFrame:
    """Return the opponent nearest to the point ``fraction`` of the way along each pass option."""
    interception_point = lerp(F.col("player"), F.col("receiver"), fraction)
    return (
        _explode_pass_options(tracking, pitch)
        .withColumn("nearest", closest_opponent(interception_point, _TIE_TOLERANCE))
        .select(
            *TRACKING_KEY,
            "receiver_id",
            F.col("nearest.player_id").alias("interceptor_id"),
            F.col("nearest.distance").alias("interceptor_distance"),
        )
    )


def _prune_candidates_per_batch(candidates: DataFrame) -> DataFrame:
    """Keep only the top-ranked keeper candidate per frame and team within each Arrow batch."""
    column_names = [*candidates.columns, "row"]

    @F.arrow_udf("boolean")
    def is_best(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        batch = pa.table([*columns, row_indices], names=column_names)
        # Two stable sorts are needed to match Spark's ordering: nulls first, NaN last.
        sorted_batch = batch.sort_by("keeper_id", null_placement="at_start").sort_by(
            "centre_offset"
        )
        best_rows = sorted_batch.group_by(_KEEPER_KEY, use_threads=False).aggregate(
            [("row", "first")]
        )
        return pa.array(np.isin(row_indices, best_rows["row_first"]))

    # The UDF depends on the other rows in the batch, so Spark must not push it below a join or filter.
    return candidates.filter(is_best.asNondeterministic()(*candidates.columns))


def find_acting_keepers(
    tracking: DataFrame, pitch: Pitch = PITCH, partitions: int | None = None
) -> DataFrame:
    """Return the player best aligned with the goal for each frame and team, regardless of role.

    Map tasks sort one batch at a time, regardless of input size. The best candidates from each
    batch are then shuffled into ``partitions`` tasks (default: the session's shuffle partitions).
    """
    candidates = tracking.filter(F.col("y").isNotNull()).select(
        *_KEEPER_KEY,
        pitch.centre_offset(F.col("y")).alias("centre_offset"),
        F.col("player_id").alias("keeper_id"),
    )
    repartition_args = (partitions, *_KEEPER_KEY) if partitions else _KEEPER_KEY
    # min() over a struct makes each task sort all its rows, so it must run after the shuffle.
    return (
        _prune_candidates_per_batch(candidates)
        .repartition(*repartition_args)
        .groupBy(*_KEEPER_KEY)
        .agg(F.min(F.struct("centre_offset", "keeper_id")).alias("keeper"))
        .select(*_KEEPER_KEY, "keeper.keeper_id", "keeper.centre_offset")
    )


def build_position_heatmap(tracking: DataFrame, pitch: Pitch = PITCH) -> DataFrame:
    """Return the distribution of each player's on-pitch frames by grid cell, across all matches."""
    x, y = F.col("x"), F.col("y")
    total_frames = F.sum("frame_count").over(Window.partitionBy("player_id"))
    return (
        tracking.filter(pitch.contains(x, y))
        .select(
            *TRACKING_KEY,
            pitch.cell_along(x - pitch.left).alias("cell_x"),
            pitch.cell_across(y).alias("cell_y"),
            "has_ball",
        )
        .distinct()
        .groupBy("player_id", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("frame_count"),
            F.count_if("has_ball").alias("ball_frames"),
        )
        .withColumn("time_share", F.col("frame_count") / total_frames)
    )
