"""Match state at each event: score, pass progress, full time and rule violations.

Events are ordered by ``seq`` only. Every recorded goal counts, even if it violates the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.numeric import indicator
from pitchframe.functions.teams import select_by_team
from pitchframe.operators.rules import (
    SETTINGS,
    is_full_time,
    passes_per_goal,
    goal_progress,
    ready_to_score,
    effective_setting,
    target_score,
)
from pitchframe.operators.running import (
    BLOCK_COL,
    CountSinceReset,
    Total,
    with_running_aggregates,
)
from pitchframe.schemas import EVENT_KEY

# Prior probabilities of passing, shooting and carrying for each team state.
PRIOR_COLUMNS = ("pass_prior", "shoot_prior", "carry_prior")
ACTION_PRIORS = {
    "target_reached": (0.58, 0.12, 0.30),
    "building": (0.70, 0.12, 0.18),
    "ready": (0.12, 0.76, 0.12),
}


def _is_team_event(team: str, condition: Column) -> Column:
    return (F.col("team") == team) & condition


def compute_match_states(
    events: DataFrame, rules: DataFrame | None, *extra_cols: str
) -> DataFrame:
    """Return deduplicated events with ``extra_cols``, match rules and pre- and post-event state.

    ``score_a`` and ``score_b`` give the score after the event. ``goals`` and ``streak`` (completed
    passes since the team's last goal) refer to the acting team. Each of the four has a matching
    ``_before`` column with its value before the event.
    """
    team = F.col("team")
    is_goal = actions.is_goal()
    is_completed = actions.is_completed()
    pre_event_aggs = {
        "score_a_before": Total(indicator(_is_team_event("A", is_goal))),
        "score_b_before": Total(indicator(_is_team_event("B", is_goal))),
        "streak_a": CountSinceReset(
            _is_team_event("A", is_completed), reset=_is_team_event("A", is_goal)
        ),
        "streak_b": CountSinceReset(
            _is_team_event("B", is_completed), reset=_is_team_event("B", is_goal)
        ),
    }
    goals_before = select_by_team(
        team, F.col("score_a_before"), F.col("score_b_before")
    )
    streak_before = select_by_team(team, F.col("streak_a"), F.col("streak_b"))
    state_cols = {
        "score_a": F.col("score_a_before") + indicator(_is_team_event("A", is_goal)),
        "score_b": F.col("score_b_before") + indicator(_is_team_event("B", is_goal)),
        "goals_before": goals_before,
        "goals": goals_before + indicator(is_goal),
        "streak_before": streak_before,
        "streak": F.when(is_goal, 0).otherwise(streak_before + indicator(is_completed)),
    }
    selected_df = events.select(*EVENT_KEY, "team", "outcome", *extra_cols)
    return (
        with_running_aggregates(
            selected_df, ["match_id"], ["seq"], before=pre_event_aggs, lookup=rules
        )
        .withColumns(state_cols)
        .drop(BLOCK_COL, "streak_a", "streak_b")
    )


def _is_after_full_time() -> Column:
    return is_full_time(F.col("score_a_before"), F.col("score_b_before"))


def running_score(events: DataFrame) -> DataFrame:
    """Compute the score after each event."""
    return compute_match_states(events, None).select(*EVENT_KEY, "score_a", "score_b")


def compute_pass_progress(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the acting team's progress towards its next goal after each event.

    Turnovers and opponent goals do not reset progress.
    """
    state_cols = (F.col("team"), F.col("goals"), F.col("streak"))
    return compute_match_states(events, rules).select(
        *EVENT_KEY,
        "team",
        "goals",
        goal_progress(*state_cols).alias("progress"),
        ready_to_score(*state_cols).alias("ready_to_score"),
    )


def _team_state() -> Column:
    """Return the acting team's state before the event, as a key of ``ACTION_PRIORS``."""
    team = F.col("team")
    return (
        F.when(F.col("goals_before") >= target_score(team), "target_reached")
        .when(F.col("streak_before") < passes_per_goal(team), "building")
        .otherwise("ready")
    )


def compute_action_priors(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each event with the action priors for the team's pre-event state."""
    priors = F.coalesce(
        *(
            F.when(F.col("team_state") == state, F.lit(list(weights)))
            for state, weights in ACTION_PRIORS.items()
        )
    )
    return (
        compute_match_states(events, rules, "action_type")
        .select(*EVENT_KEY, "action_type", _team_state().alias("team_state"))
        .withColumns({name: priors[index] for index, name in enumerate(PRIOR_COLUMNS)})
    )


def find_rule_violations(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the events that violate the match rules, each with its most severe violation."""
    state = _team_state()
    violation = (
        F.when(_is_after_full_time(), "after_full_time")
        .when(actions.is_goal() & (state == "target_reached"), "goal_over_target")
        .when(actions.is_goal() & (state == "building"), "early_goal")
        .when(~actions.is_shot() & (state == "ready"), "ready_without_shot")
    )
    return (
        compute_match_states(events, rules, "action_type")
        .select(*EVENT_KEY, "team", violation.alias("breach"))
        .filter(F.col("breach").isNotNull())
    )


def _join_match_endings(
    events: DataFrame, rules: DataFrame, join_type: str
) -> DataFrame:
    """Aggregate full-time details per match and join them to ``rules`` using ``join_type``."""
    ends_match = (
        is_full_time(F.col("score_a"), F.col("score_b")) & ~_is_after_full_time()
    )
    finished_at_kickoff = is_full_time(F.lit(0), F.lit(0))
    return (
        compute_match_states(events, rules, "elapsed_s")
        .groupBy("match_id")
        .agg(
            F.min(F.when(ends_match, F.col("seq"))).alias("full_time_seq"),
            F.min(F.when(ends_match, F.col("elapsed_s"))).alias("elapsed_s"),
            F.count_if(_is_after_full_time()).alias("events_after"),
        )
        .join(rules, "match_id", join_type)
        .withColumns(
            {
                "finished": finished_at_kickoff | F.col("full_time_seq").isNotNull(),
                "elapsed_s": F.when(finished_at_kickoff, 0.0).otherwise(
                    F.col("elapsed_s")
                ),
                "events_after": F.coalesce("events_after", F.lit(0)),
            }
        )
    )


def find_full_time_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the event that ends each match. If both targets are 0, it ends before any event."""
    return _join_match_endings(events, rules, "full").select(
        "match_id", "finished", "full_time_seq", "elapsed_s", "events_after"
    )


def compute_setup_outcomes(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate match counts, finished counts and durations for each rule combination played."""
    return (
        _join_match_endings(events, rules, "left")
        .groupBy(*(effective_setting(name).alias(name) for name in SETTINGS))
        .agg(
            F.count("*").alias("match_count"),
            F.count_if("finished").alias("finished_count"),
            F.avg("elapsed_s").alias("mean_length_s"),
            F.max("elapsed_s").alias("max_length_s"),
        )
    )
