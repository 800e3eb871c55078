"""Pitch geometry and distances. A point is any struct column with fields ``x`` and ``y``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.numeric import clip
from pitchframe.functions.teams import select_by_team

# Range of the model's distance-to-goal feature, independent of the coordinate unit.
GOAL_DISTANCE_RANGE = (1.0, 55.0)


@dataclass(frozen=True)
class Pitch:
    """Pitch dimensions in tracking feed units. The defaults are in pixels.

    ``goal_y`` is the centre of both goals, which may differ from the middle of the pitch. A
    teammate less than ``level_margin`` behind the ball still counts as forward.
    """

    left: float = 55.0
    right: float = 1045.0
    top: float = 70.0
    bottom: float = 630.0
    goal_y: float = 340.0
    goal_half_width: float = 58.0
    press_radius: float = 155.0
    level_margin: float = 20.0
    cells_along: int = 10
    cells_across: int = 5

    def contains(self, x: Column, y: Column) -> Column:
        """Return whether a position is within the pitch bounds (inclusive)."""
        return x.between(self.left, self.right) & y.between(self.top, self.bottom)

    def to_goal_line(self, team: Column, x: Column) -> Column:
        """Return the distance from ``x`` to the goal line that ``team`` attacks."""
        return F.abs(select_by_team(team, self.right, self.left) - x)

    def distance_from_goal(self, team: Column, x: Column) -> Column:
        """Compute the model's ``distance_goal`` feature along the x axis, ignoring y."""
        min_distance, max_distance = GOAL_DISTANCE_RANGE
        scaled = self.to_goal_line(team, x) / (self.right - self.left) * max_distance
        return clip(scaled, min_distance, max_distance)

    def centre_offset(self, y: Column) -> Column:
        """Return the absolute offset of ``y`` from the centre of the goals."""
        return F.abs(y - self.goal_y)

    def cell_along(self, goal_line_distance: Column) -> Column:
        """Return the 0-based grid column for a distance from a goal line."""
        return _cell_index(goal_line_distance, self.right - self.left, self.cells_along)

    def cell_across(self, y: Column) -> Column:
        """Return the 0-based grid row for ``y``."""
        return _cell_index(y - self.top, self.bottom - self.top, self.cells_across)


PITCH = Pitch()


def _cell_index(offset: Column, extent: float, num_cells: int) -> Column:
    return clip(F.floor(offset / (extent / num_cells)), 0, num_cells - 1).cast("int")


def has_coordinates(point: Column) -> Column:
    """Return whether both coordinates are non-null."""
    return point["x"].isNotNull() & point["y"].isNotNull()


def squared_distance(start: Column, end: Column) -> Column:
    """Return the squared Euclidean distance, or null if any coordinate is null."""
    return (end["x"] - start["x"]) ** 2 + (end["y"] - start["y"]) ** 2


def distance(start: Column, end: Column) -> Column:
    """Return the Euclidean distance, or null if any coordinate is null."""
    return F.sqrt(squared_distance(start, end))


def lerp(start: Column, end: Column, fraction: Column | float) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return F.struct(
        *(
            (start[axis] + fraction * (end[axis] - start[axis])).alias(axis)
            for axis in ("x", "y")
        )
    )
