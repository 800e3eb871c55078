"""Ball position estimates for every tracked frame, since neither feed records the position."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.geometry import PITCH, Pitch, distance, has_coordinates, lerp
from pitchframe.functions.teams import select_by_team
from pitchframe.operators.frames import assemble_frames, ball_owner
from pitchframe.operators.running import RunningMax, with_running_aggregates
from pitchframe.schemas import FRAME_KEY


@dataclass(frozen=True)
class BallFlightConfig:
    """Flight parameters for a kicked ball, in pitch units.

    The ball moves in a straight line at ``speed`` units per second and is modelled for a maximum
    duration of ``longest``. A shot that crosses the goal line stops ``beyond_goal_line`` past it.
    """

    speed: float = 660.0
    longest: timedelta = timedelta(seconds=2)
    beyond_goal_line: float = 26.0


def compute_ball_trajectory(
    tracking: DataFrame,
    events: DataFrame,
    config: BallFlightConfig = BallFlightConfig(),
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Return the ``ball_state`` and ball position for every tracked frame.

    An ``owned`` ball takes its owner's position. Otherwise it is ``kicked`` if the latest pass or
    shot in an earlier frame is within ``config.longest`` and no player has owned the ball since.
    Its position is then interpolated from the kicker to the receiver's position at the time of the
    kick, or to where it crossed the goal line. If there is no such kick, or either endpoint is
    missing, the state is ``unknown``.
    """
    frames = with_running_aggregates(
        _get_frames_with_kicks(tracking, events, config, pitch),
        ["match_id"],
        ["frame_id"],
        before={
            "last_kick": RunningMax(F.col("kick")),
            "last_owned": RunningMax(F.when(F.col("owned"), F.col("frame_id"))),
        },
    )
    kick = F.col("last_kick")
    is_owned = F.col("owned")
    flight_seconds = (F.unix_micros("ts") - F.unix_micros(kick["ts"])) / 1e6
    path_length = distance(kick["start"], kick["target"])
    travelled = config.speed * flight_seconds
    unowned_since_kick = F.coalesce(
        F.col("last_owned") <= kick["frame_id"], F.lit(True)
    )
    is_kicked = (
        flight_seconds.between(0, config.longest.total_seconds())
        & unowned_since_kick
        & path_length.isNotNull()
    )
    interpolated = F.when(
        travelled < path_length,
        lerp(kick["start"], kick["target"], travelled / path_length),
    )
    ball_position = F.when(is_owned, F.col("feet")).when(
        is_kicked, interpolated.otherwise(kick["target"])
    )
    return frames.filter(F.isnotnull("ts")).select(
        *FRAME_KEY,
        F.when(is_owned, "owned")
        .when(is_kicked, "kicked")
        .otherwise("unknown")
        .alias("ball_state"),
        ball_position["x"].alias("ball_x"),
        ball_position["y"].alias("ball_y"),
    )


def _get_frames_with_kicks(
    tracking: DataFrame, events: DataFrame, config: BallFlightConfig, pitch: Pitch
) -> DataFrame:
    """Full outer join tracked frames with each frame's last pass or shot, as ``kick``."""
    event_struct = F.struct(
        "seq", "ts", "team", "player_id", "outcome", "receiver_id", "end_y"
    )
    kicks_by_frame = events.filter(actions.is_pass() | actions.is_shot()).groupBy(
        *FRAME_KEY
    )
    event = F.col("event")

    def get_position(player: Column) -> Column:
        return F.when(
            has_coordinates(player),
            F.struct(*(player[axis].alias(axis) for axis in "xy")),
        )

    def lookup_position(player_id: Column) -> Column:
        return get_position(
            F.get(
                F.filter("players", lambda player: player["player_id"] == player_id), 0
            )
        )

    offset = config.beyond_goal_line
    behind_goal_x = select_by_team(
        event["team"], pitch.right + offset, pitch.left - offset
    )
    target = F.when(
        actions.has_outcome("goal", "wide", event=event),
        F.struct(behind_goal_x.alias("x"), event["end_y"].alias("y")),
    ).when(event["outcome"].isNotNull(), lookup_position(event["receiver_id"]))
    endpoints = lookup_position(event["player_id"]).alias("start"), target.alias(
        "target"
    )
    kick = F.struct("event.seq", "frame_id", "event.ts", *endpoints)
    return (
        assemble_frames(tracking, ["has_ball"], ["ts"])
        .join(
            kicks_by_frame.agg(F.max(event_struct).alias("event")),
            list(FRAME_KEY),
            "full",
        )
        .select(
            *FRAME_KEY,
            "ts",
            ball_owner().isNotNull().alias("owned"),
            get_position(ball_owner()).alias("feet"),
            F.when(event.isNotNull(), kick).alias("kick"),
        )
    )
