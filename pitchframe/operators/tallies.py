"""The latest state of each match, aggregated from per-block event counts.

A block's counts do not depend on the rules or on other blocks. A late event therefore affects
only one block, which lets the batch and streaming jobs share this code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.clock import match_minute
from pitchframe.functions.teams import TEAMS, team_name
from pitchframe.operators.rules import (
    is_full_time,
    goal_progress,
    ready_to_score,
    target_score,
)
from pitchframe.operators.running import (
    BLOCK_COL,
    MEMBERS_COL,
    Total,
    pack_blocks,
    with_block_prefixes,
)
from pitchframe.schemas import EVENT_KEY

# Columns of the last event that a summary needs to derive the match minute and ball owner.
LAST_EVENT_COLUMNS = ("elapsed_s", "player_id", "receiver_id")

_COUNT_PREDICATES = {
    "goals": actions.is_goal,
    "passes_completed": actions.is_completed,
    "shots": actions.is_shot,
    "wide": actions.is_wide,
    "turnovers": actions.is_turnover,
}
_TOTAL_COLUMNS = (*_COUNT_PREDICATES, "passes", "streak")


def team_total(metric: str, team: str) -> Column:
    """Return a team's ``compute_match_totals`` column (e.g. ``goals_a``), or 0 with no events."""
    return F.coalesce(f"{metric}_{team.lower()}", F.lit(0))


def pack_event_blocks(events: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Pack deduplicated events by match, team and block, with count inputs and ``extra_cols``."""
    selected_df = events.select(
        *EVENT_KEY, "team", "action_type", "outcome", *extra_cols
    )
    return pack_blocks(selected_df, ["match_id", "team"], "seq")


def compute_block_counts(
    events: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Pack events into blocks and compute the counts for each block."""
    return aggregate_event_blocks(pack_event_blocks(events, extra_cols))


def aggregate_event_blocks(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Count the events in each block from ``pack_event_blocks``, retaining ``passthrough_cols``.

    ``passes_before_goal`` holds, for each goal, the number of completed passes preceding it in
    the block. ``last_event`` is the block's last event, including any extra columns.
    """
    counts = (
        F.size(F.filter(MEMBERS_COL, predicate)).cast("bigint").alias(name)
        for name, predicate in _COUNT_PREDICATES.items()
    )
    goals_and_passes = F.sort_array(
        F.filter(
            MEMBERS_COL,
            lambda event: actions.is_goal(event) | actions.is_completed(event),
        )
    )
    goal_indices = F.array_compact(
        F.transform(
            goals_and_passes, lambda event, index: F.when(actions.is_goal(event), index)
        )
    )
    return blocks.select(
        "match_id",
        "team",
        BLOCK_COL,
        *counts,
        F.transform(goal_indices, lambda index, prior_goals: index - prior_goals).alias(
            "passes_before_goal"
        ),
        F.array_max(MEMBERS_COL).withField("team", F.col("team")).alias("last_event"),
        *passthrough_cols,
    )


def compute_match_totals(
    block_counts: DataFrame, rules: DataFrame, idle_matches: bool = False
) -> DataFrame:
    """Return one row per match with its rules, its ``last_event`` and both teams' totals.

    In addition to the event counts, ``passes`` counts completed passes before the team reached
    its target score and ``streak`` counts those since its last goal. Set ``idle_matches`` to
    include matches that have rules but no events. Access the totals through ``team_total``.
    """
    running_totals = {
        name: Total(F.col(name)) for name in ("goals", "passes_completed")
    }
    blocks = with_block_prefixes(block_counts, ["match_id", "team"], running_totals)

    goals_remaining = target_score(F.col("team")) - F.col("earlier_goals")
    passes = (
        F.when(goals_remaining <= 0, 0)
        .when(goals_remaining > F.col("goals"), F.col("passes_completed"))
        .otherwise(F.element_at("passes_before_goal", goals_remaining.cast("int")))
    )
    passes_at_last_goal = F.col("earlier_passes_completed") + F.array_max(
        "passes_before_goal"
    )

    def build_team_aggs(team: str) -> list[Column]:
        def team_value_or_zero(value: Column) -> Column:
            return F.coalesce(F.when(F.col("team") == team, value), F.lit(0))

        aggs = {
            name: F.sum(team_value_or_zero(F.col(name))) for name in _COUNT_PREDICATES
        }
        aggs["passes"] = F.sum(team_value_or_zero(passes))
        aggs["streak"] = aggs["passes_completed"] - F.max(
            team_value_or_zero(passes_at_last_goal)
        )
        return [total.alias(f"{name}_{team.lower()}") for name, total in aggs.items()]

    return (
        blocks.join(rules, "match_id", "left")
        .groupBy("match_id")
        .agg(
            *build_team_aggs("A"),
            *build_team_aggs("B"),
            F.max("last_event").alias("last_event"),
        )
        .join(rules, "match_id", "full" if idle_matches else "left")
    )


def is_finished() -> Column:
    """Return whether the match in a ``compute_match_totals`` row has finished."""
    return is_full_time(team_total("goals", "A"), team_total("goals", "B"))


def progress_of(team: str) -> Column:
    """Return a team's progress towards its next goal for a ``compute_match_totals`` row."""
    return goal_progress(
        F.lit(team), team_total("goals", team), team_total("streak", team)
    )


def current_minute() -> Column:
    """Return the last event's minute for a ``compute_match_totals`` row, or 1 with no events."""
    return match_minute(
        F.coalesce("last_event.elapsed_s", F.lit(0.0)), F.col("match_seconds")
    )


def _unpivot_teams(totals: DataFrame) -> DataFrame:
    team_structs = (
        F.struct(
            F.lit(team).alias("team"),
            *(team_total(name, team).alias(name) for name in _TOTAL_COLUMNS),
        )
        for team in TEAMS
    )
    return totals.select("*", F.inline(F.array(*team_structs)))


def compute_team_states(totals: DataFrame) -> DataFrame:
    """Unpivot ``compute_match_totals`` output to one row per team, with stats and goal progress."""
    state_cols = (F.col("team"), F.col("goals"), F.col("streak"))
    return _unpivot_teams(totals).select(
        *("match_id", "team", "goals", "passes", "shots", "wide", "turnovers"),
        goal_progress(*state_cols).alias("progress"),
        ready_to_score(*state_cols).alias("ready_to_score"),
        is_finished().alias("finished"),
    )


def compute_team_stats(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute both teams' statistics for every match that has events or rules."""
    return _unpivot_teams(
        compute_match_totals(compute_block_counts(events), rules, idle_matches=True)
    ).select(
        "match_id",
        "team",
        team_name(F.col("team")).alias("team_name"),
        *("goals", "passes_completed", "passes", "shots", "wide", "turnovers"),
    )


def build_match_summary(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row with the latest state of each match that has events or rules."""
    block_counts = compute_block_counts(events, LAST_EVENT_COLUMNS)
    team_metrics = {
        "score": lambda team: team_total("goals", team),
        "target": lambda team: target_score(F.lit(team)),
        "progress": progress_of,
        "shots": lambda team: team_total("shots", team),
    }
    return compute_match_totals(block_counts, rules, idle_matches=True).select(
        "match_id",
        *(
            metric_fn(team).alias(f"{name}_{team.lower()}")
            for name, metric_fn in team_metrics.items()
            for team in TEAMS
        ),
        current_minute().alias("match_minute"),
        actions.ball_owner_after(F.col("last_event")).alias("owner_id"),
        is_finished().alias("finished"),
    )
