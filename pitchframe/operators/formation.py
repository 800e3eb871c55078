"""Team shape metrics computed from player positions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.geometry import PITCH, Pitch
from pitchframe.functions.teams import TEAMS, opposing_team
from pitchframe.operators.frames import assemble_frames, ball_owner


def hull_area(xs: Column, ys: Column) -> Column:
    """Return the convex hull area from two short coordinate arrays; 0 for a point or a line."""

    @F.arrow_udf("double")
    def hull_areas(xs: pa.Array, ys: pa.Array) -> pa.Array:
        sizes = xs.value_lengths().to_numpy()
        areas = np.zeros(len(xs))
        for size in np.unique(sizes[sizes > 2]):
            mask = sizes == size
            x, y = (
                axis.filter(mask).flatten().to_numpy().reshape(-1, size)
                for axis in (xs, ys)
            )
            areas[mask] = _compute_hull_areas(x.T, y.T)
        return pa.array(areas)

    return hull_areas(xs, ys)


def _compute_hull_areas(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the convex hull area of each column of points by integrating its height along x.

    The height at each point is the vertical extent of all chords that cross its x coordinate.
    Unlike tracing the hull boundary, this needs no orientation tests that rounding could flip.
    """
    order = np.argsort(x, axis=0)
    x = np.take_along_axis(x, order, 0)
    y = np.take_along_axis(y, order, 0)
    upper, lower = y.copy(), y.copy()
    for left, right in combinations(range(len(x)), 2):
        inner = slice(left + 1, right)
        dx = np.where(x[right] > x[left], x[right] - x[left], 1.0)
        chord = y[left] + (y[right] - y[left]) * (x[inner] - x[left]) / dx
        upper[inner], lower[inner] = np.maximum(upper[inner], chord), np.minimum(
            lower[inner], chord
        )
    return np.trapezoid(upper - lower, x, axis=0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def compute_team_shape(
    tracking: DataFrame, roster: DataFrame, pitch: Pitch = PITCH
) -> DataFrame:
    """Compute each team's mean depth, length, width and area per match and possession phase.

    Only players on the pitch count, and all frames with at least one of them are weighted equally.
    Distance from the home position is averaged over player rows rather than frames, and excludes
    players with no home position in the roster.
    """
    home_positions = roster.select("player_id", "home_x", "home_y")
    home_distance = F.hypot(F.col("x") - F.col("home_x"), F.col("y") - F.col("home_y"))
    player_rows = tracking.join(home_positions, "player_id", "left").withColumn(
        "strayed", home_distance
    )

    team = F.col("team")
    x = F.col("own.x")
    y = F.col("own.y")
    team_players = F.filter(
        "players", lambda p: (p.team == team) & pitch.contains(p.x, p.y)
    )
    owning_team = ball_owner()["team"]
    phase = (
        F.when(owning_team == team, "attacking")
        .when(owning_team != team, "defending")
        .otherwise("loose")
    )
    home_distances = F.array_compact("own.strayed")
    return (
        assemble_frames(player_rows, ["has_ball", "strayed"])
        .withColumn("team", F.explode(F.lit(list(TEAMS))))
        .select("match_id", "team", phase.alias("phase"), team_players.alias("own"))
        .filter(F.size("own") > 0)
        .groupBy("match_id", "team", "phase")
        .agg(
            F.count("*").alias("frame_count"),
            F.avg(
                pitch.to_goal_line(opposing_team(team), _array_sum(x) / F.size(x))
            ).alias("mean_depth"),
            F.avg(F.array_max(x) - F.array_min(x)).alias("mean_length"),
            F.avg(F.array_max(y) - F.array_min(y)).alias("mean_width"),
            F.avg(hull_area(x, y)).alias("mean_area"),
            F.try_divide(
                F.sum(_array_sum(home_distances)), F.sum(F.size(home_distances))
            ).alias("mean_home_distance"),
        )
    )
