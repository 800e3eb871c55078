"""Team expressions. ``A`` (red) attacks towards larger x and ``B`` (blue) towards smaller x."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEAMS = ("A", "B")


def select_by_team(
    team: Column, value_a: Column | float | str, value_b: Column | float | str
) -> Column:
    """Return ``value_a`` for team A, ``value_b`` for team B, and null otherwise."""
    return F.when(team.isin("A"), value_a).when(team.isin("B"), value_b)


def team_name(team: Column) -> Column:
    """Return the team's display name, ``Red`` or ``Blue``."""
    return select_by_team(team, "Red", "Blue")


def opposing_team(team: Column) -> Column:
    """Return the opposing team."""
    return select_by_team(team, "B", "A")


def attack_direction(team: Column) -> Column:
    """Return the direction (1 or -1) in which ``team`` attacks along the x axis."""
    return select_by_team(team, 1, -1)
