"""Match rules: each team's target score and the number of passes required before each goal.

These expressions read the ``match_rules`` columns after a left join, so a missing row and a null
value both fall back to the default.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.teams import select_by_team


class Setting(NamedTuple):
    """The default and minimum allowed value of a match setting."""

    default: int
    minimum: int


SETTINGS = {
    "red_target_score": Setting(default=2, minimum=0),
    "blue_target_score": Setting(default=1, minimum=0),
    "red_passes_per_goal": Setting(default=4, minimum=1),
    "blue_passes_per_goal": Setting(default=4, minimum=1),
}


def effective_setting(name: str) -> Column:
    """Return a setting's configured value, falling back to its default in ``SETTINGS``."""
    return F.coalesce(F.col(name), F.lit(SETTINGS[name].default))


def target_score(team: Column) -> Column:
    """Return the number of goals ``team`` must score for the match to end."""
    return select_by_team(
        team,
        effective_setting("red_target_score"),
        effective_setting("blue_target_score"),
    )


def passes_per_goal(team: Column) -> Column:
    """Return the number of passes ``team`` must complete before each goal."""
    return select_by_team(
        team,
        effective_setting("red_passes_per_goal"),
        effective_setting("blue_passes_per_goal"),
    )


def is_full_time(score_a: Column, score_b: Column) -> Column:
    """Check whether both teams have reached their targets. Elapsed time never ends a match."""
    return (score_a >= effective_setting("red_target_score")) & (
        score_b >= effective_setting("blue_target_score")
    )


def goal_progress(team: Column, goals: Column, passes_since_goal: Column) -> Column:
    """Return the pass count towards the team's next goal, or 0 once it has reached its target."""
    return F.when(goals < target_score(team), passes_since_goal).otherwise(0)


def ready_to_score(team: Column, goals: Column, passes_since_goal: Column) -> Column:
    """Check whether the team still needs a goal and has completed the required passes."""
    return (goals < target_score(team)) & (passes_since_goal >= passes_per_goal(team))
