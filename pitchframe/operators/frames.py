"""Group tracking rows into frames.

A frame holds the players on the pitch at one instant. Its size is bounded regardless of match
length or duplicate rows. Proximity queries are therefore evaluated within the frame, with one
shuffle and no self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.geometry import PITCH, Pitch, distance, has_coordinates
from pitchframe.functions.teams import TEAMS
from pitchframe.schemas import FRAME_KEY


def assemble_frames(
    tracking: DataFrame,
    player_columns: Sequence[str] = (),
    frame_columns: Sequence[str] = (),
    keys: Sequence[str] = FRAME_KEY,
) -> DataFrame:
    """Collect each frame's distinct ``players``: id, team, position and ``player_columns``.

    ``frame_columns`` must be constant within a frame. For streaming input, include the watermarked
    ``ts`` in ``keys`` so that frames can be finalized.
    """
    player = F.struct("player_id", "team", "x", "y", *player_columns)
    frame_aggs = (F.min(name).alias(name) for name in frame_columns)
    return tracking.groupBy(*keys).agg(
        F.collect_set(player).alias("players"), *frame_aggs
    )


def filter_to_frames(tracking: DataFrame, frame_keys: DataFrame) -> DataFrame:
    """Semi-join tracking rows to ``frame_keys`` so that only those frames are assembled."""
    return tracking.join(frame_keys.select(*FRAME_KEY), list(FRAME_KEY), "left_semi")


def _located_opponents(team: Column) -> Column:
    return F.filter("players", lambda p: (p["team"] != team) & has_coordinates(p))


def explode_players(frames: DataFrame) -> DataFrame:
    """Explode frames to one row per ``player``, with the ``opponents`` that have coordinates."""
    # Exploding by team first computes the opponents twice per frame instead of once per player.
    side = F.col("side")
    return (
        frames.withColumn("side", F.explode(F.lit(list(TEAMS))))
        .withColumn("opponents", _located_opponents(side))
        .withColumn(
            "player", F.explode(F.filter("players", lambda p: p["team"] == side))
        )
        .withColumn("player_id", F.col("player.player_id"))
        .drop("side")
    )


def explode_carriers(frames: DataFrame) -> DataFrame:
    """Like ``explode_players``, for ball carriers only. A malformed frame may have several."""
    return (
        frames.withColumn(
            "player", F.explode(F.filter("players", lambda p: p["has_ball"]))
        )
        .withColumn("player_id", F.col("player.player_id"))
        .withColumn("opponents", _located_opponents(F.col("player.team")))
    )


def ball_owner() -> Column:
    """Return the ball owner among ``players``, as in ``get_frame_owners``; null if loose."""
    return F.array_min(F.filter("players", lambda p: p["has_ball"]))


def with_owner(frames: DataFrame) -> DataFrame:
    """Add each frame's ``ball_owner`` as ``player``, and the ``opponents`` with coordinates."""
    frames_with_owner = frames.withColumn("player", ball_owner())
    return frames_with_owner.withColumn(
        "opponents", _located_opponents(F.col("player.team"))
    )


def join_player_frames(
    player_rows: DataFrame, frames: DataFrame, keep_untracked: bool = False
) -> DataFrame:
    """Like ``explode_players``, for the frame and ``player_id`` of each row in ``player_rows``."""
    how, explode = ("left", F.explode_outer) if keep_untracked else ("inner", F.explode)
    matching_players = F.filter(
        "players", lambda p: p["player_id"] == F.col("player_id")
    )
    return (
        player_rows.join(frames, list(FRAME_KEY), how)
        .withColumn("player", explode(matching_players))
        .withColumn("opponents", _located_opponents(F.col("player.team")))
    )


def teammates() -> Column:
    """Return the teammates of ``player`` that have coordinates in the frame."""
    return F.filter(
        "players",
        lambda other: (other["team"] == F.col("player.team"))
        & (other["player_id"] != F.col("player.player_id"))
        & has_coordinates(other),
    )


def pressing_opponent_count(pitch: Pitch = PITCH) -> Column:
    """Count opponents within the press radius; null if ``player`` has no coordinates."""
    player = F.col("player")
    pressing = F.filter(
        "opponents", lambda other: distance(player, other) <= pitch.press_radius
    )
    return F.when(has_coordinates(player), F.size(pressing))


def closest_opponent(point: Column, tolerance: float = 0.0) -> Column:
    """Return the ``player_id`` and ``distance`` of ``player``'s opponent nearest to ``point``.

    Distances within ``tolerance`` of the minimum count as ties, which are broken by roster order.
    """
    opponent_distances = F.transform(
        "opponents",
        lambda other: F.struct(
            distance(point, other).alias("distance"),
            other["player_id"].alias("player_id"),
        ),
    )

    def select_nearest(candidates: Column) -> Column:
        max_distance = F.array_min(candidates["distance"]) + tolerance
        tied = F.filter(
            candidates, lambda candidate: candidate["distance"] <= max_distance
        )
        min_id = F.array_min(tied["player_id"])
        return F.get(
            F.filter(tied, lambda candidate: candidate["player_id"] == min_id), 0
        )

    if tolerance:
        # Bind the distances to a lambda argument so that they are evaluated only once.
        return F.when(
            has_coordinates(point),
            F.transform(F.array(opponent_distances), select_nearest)[0],
        )
    return F.when(has_coordinates(point), F.array_min(opponent_distances))


def get_frame_owners(tracking: DataFrame, clock: str = "elapsed_s") -> DataFrame:
    """Return one row per frame with its ``clock`` column, ``owner_id`` and ``team``.

    The owner and team are null for a loose ball. If several players are flagged as having the
    ball, the first in roster order is the owner.
    """
    # A numeric min is unaffected by duplicates and keeps this a hash aggregation.
    min_carrier_ids = (
        F.min(
            F.when(F.col("has_ball") & (F.col("team") == team), F.col("player_id"))
        ).alias(team)
        for team in TEAMS
    )
    owner_id = F.least(*TEAMS)
    owning_team = F.coalesce(*(F.when(F.col(team) == owner_id, team) for team in TEAMS))
    return (
        tracking.groupBy(*FRAME_KEY, clock)
        .agg(*min_carrier_ids)
        .select(
            *FRAME_KEY, clock, owner_id.alias("owner_id"), owning_team.alias("team")
        )
    )
