"""Spectator-facing text: commentary, goal banners and scoreboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.clock import match_minute
from pitchframe.functions.teams import select_by_team, opposing_team, team_name
from pitchframe.functions.text import format_template, format_or_unknown, format_percent
from pitchframe.operators import tallies
from pitchframe.operators.joins import join_optional
from pitchframe.operators.prediction_log import get_latest_predictions
from pitchframe.operators.rules import (
    SETTINGS,
    is_full_time,
    passes_per_goal,
    goal_progress,
    ready_to_score,
    effective_setting,
    target_score,
)
from pitchframe.operators.tallies import team_total
from pitchframe.operators.timeline import compute_match_states
from pitchframe.schemas import EVENT_KEY, OUTPUTS

# Commentary shown after an event ends, keyed by event kind.
COMMENTARY_TEMPLATES = {
    "carry": "{team} carries ball",
    "completed": "{team} random pass {progress}/{due}",
    "kept": "{team} keeps ball; target score reached",
    "intercepted": "{team} pass intercepted by {other} #{shirt}",
    "blocked": "{other} wins ball from early {team} shot",
    "wide": "{team} shot goes wide before required passes ({progress}/{due})",
    "goal": "{team} goal after required passes",
    "full_time": "FULL TIME - Red {score_a} - {score_b} Blue",
}
OPENING_COMMENTARY = "User match setup ready"

# Commentary shown when the ball is kicked, keyed by the event's eventual outcome.
KICK_COMMENTARY_TEMPLATES = {
    "carry": COMMENTARY_TEMPLATES["carry"],
    "completed": "{team} random pass toward #{shirt}",
    "intercepted": COMMENTARY_TEMPLATES["intercepted"],
    "blocked": "{team} early shot is blocked by {other} #{shirt}",
    "wide": "{team} shoots early and sends it wide ({progress}/{due})",
    "goal": "{team} shoots after required passes",
}

# Prediction captions: one for a shot taken after the required passes, one for any other action.
READY_SHOT_CAPTION = "Shoot after user passes"
ACTION_CAPTION = "Random {action_type}"

# Goal banner templates, plus the line added when the goal ends the match.
GOAL_BANNER = {
    "scorer_text": "{team} team scored",
    "score_text": "{score_a} - {score_b}",
}
FULL_TIME_BANNER = "Red {score_a} - {score_b} Blue"

# Scoreboard panel templates, from left to right.
SCOREBOARD_TEMPLATES = {
    "score_text": "Red {goals_a} - {goals_b} Blue",
    "target_text": "Target {red_target_score}-{blue_target_score}",
    "minute_text": "Minute {minute}",
    "owner_text": "{owner}",
    "passes_text": "Passes R {red}/{red_passes_per_goal} B {blue}/{blue_passes_per_goal}",
    "shots_text": "Shots R{shots_a} B{shots_b}",
    "prediction_text": "AI P {pass_success_probability} G {goal_probability} F {fatigue_risk}",
}
OWNER_CAPTION = "{team} #{shirt} {role}"
LOOSE_BALL_CAPTION = "Loose ball"


def _is_deciding_goal() -> Column:
    reaches_target = F.col("goals") == target_score(F.col("team"))
    return (
        actions.is_goal()
        & reaches_target
        & is_full_time(F.col("score_a"), F.col("score_b"))
    )


def _event_outcome() -> Column:
    return F.when(actions.is_carry(), "carry").otherwise(F.col("outcome"))


def _render_commentary(
    states: DataFrame, roster: DataFrame, kind: Column, templates: Mapping[str, str]
) -> DataFrame:
    """Add ``commentary`` to post-event match states, using the template selected by ``kind``."""
    team = F.col("team")
    template_args = {
        "team": team_name(team),
        "other": team_name(opposing_team(team)),
        "progress": goal_progress(team, F.col("goals"), F.col("streak")),
        "due": passes_per_goal(team),
        "shirt": format_or_unknown(F.col("shirt_number")),
    }
    cases = (
        F.when(F.col("kind") == key, format_template(text, **template_args))
        for key, text in templates.items()
    )
    shirt_numbers = roster.select(
        F.col("player_id").alias("receiver_id"), "shirt_number"
    )
    return (
        join_optional(states, shirt_numbers, "receiver_id", EVENT_KEY)
        .withColumn("kind", kind)
        .withColumn("commentary", F.coalesce(*cases))
    )


def _with_commentary(states: DataFrame, roster: DataFrame) -> DataFrame:
    target_reached = F.col("goals") >= target_score(F.col("team"))
    kind = (
        F.when(actions.is_completed() & target_reached, "kept")
        .when(_is_deciding_goal(), "full_time")
        .otherwise(_event_outcome())
    )
    return _render_commentary(states, roster, kind, COMMENTARY_TEMPLATES)


def build_event_commentary(
    events: DataFrame, rules: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return commentary for each event, or null for a pass or shot with no recorded outcome."""
    states = compute_match_states(events, rules, "action_type", "receiver_id")
    return _with_commentary(states, roster).select(*EVENT_KEY, "commentary")


def build_kick_commentary(
    events: DataFrame, rules: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the ``caption`` and ``commentary`` shown while each event is in progress."""
    was_ready = ready_to_score(
        F.col("team"), F.col("goals_before"), F.col("streak_before")
    )
    caption = F.when(actions.is_shot() & was_ready, READY_SHOT_CAPTION)
    states = compute_match_states(events, rules, "action_type", "receiver_id")
    return _render_commentary(
        states, roster, _event_outcome(), KICK_COMMENTARY_TEMPLATES
    ).select(
        *EVENT_KEY,
        caption.otherwise(format_template(ACTION_CAPTION)).alias("caption"),
        "commentary",
    )


def build_goal_banners(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each goal's banner and minute; ``full_time_text`` is set only for a deciding goal.

    A match with a 0-0 target ends immediately and gets a full-time banner row with a null ``seq``.
    """
    scoring_team = team_name(F.col("team"))
    zero_scores = {"score_a": F.lit(0), "score_b": F.lit(0)}
    goalless_banners = rules.filter(is_full_time(**zero_scores)).select(
        "match_id",
        F.lit(1).alias("match_minute"),
        format_template(FULL_TIME_BANNER, **zero_scores).alias("full_time_text"),
    )
    goal_banners = compute_match_states(
        events.filter(actions.is_goal()), rules, "elapsed_s"
    ).select(
        *EVENT_KEY,
        match_minute(F.col("elapsed_s"), F.col("match_seconds")).alias("match_minute"),
        *(
            format_template(template, team=scoring_team).alias(name)
            for name, template in GOAL_BANNER.items()
        ),
        F.when(_is_deciding_goal(), format_template(FULL_TIME_BANNER)).alias(
            "full_time_text"
        ),
    )
    return goal_banners.unionByName(goalless_banners, allowMissingColumns=True)


def with_last_commentary(totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``commentary`` for each match's last event to the output of ``compute_match_totals``."""

    def acting_team_total(metric: str) -> Column:
        return select_by_team(
            F.col("last_event.team"), team_total(metric, "A"), team_total(metric, "B")
        )

    states = totals.select(
        "*",
        "last_event.*",
        team_total("goals", "A").alias("score_a"),
        team_total("goals", "B").alias("score_b"),
        acting_team_total("goals").alias("goals"),
        acting_team_total("streak").alias("streak"),
    )
    return _with_commentary(states, roster).select(*totals.columns, "commentary")


def current_commentary() -> Column:
    """Return a totals row's ``commentary``, or fallback text if the match has no events yet."""
    goalless_text = format_template(
        COMMENTARY_TEMPLATES["full_time"], score_a=F.lit(0), score_b=F.lit(0)
    )
    return (
        F.when(F.col("last_event").isNotNull(), F.col("commentary"))
        .when(tallies.is_finished(), goalless_text)
        .otherwise(OPENING_COMMENTARY)
    )


def get_latest_owners(tracking: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each match's latest tracked ``frame_id`` and ball ``owner`` caption, if any."""
    # The max of this key selects the latest frame's ball carrier, breaking ties by roster order.
    sort_key = F.struct(
        "frame_id", "has_ball", F.bitwise_not("player_id"), "player_id", "team"
    )
    caption = format_template(
        OWNER_CAPTION,
        team=team_name(F.col("team")),
        shirt=format_or_unknown(F.col("shirt_number")),
        role=format_or_unknown(F.col("role_name")),
    )
    # A struct max requires a sort, so pre-aggregate to two rows per player with a numeric max.
    return (
        tracking.groupBy("match_id", "player_id", "team", "has_ball")
        .agg(F.max("frame_id").alias("frame_id"))
        .groupBy("match_id")
        .agg(F.max(sort_key).alias("last"))
        .select(
            "match_id", "last.frame_id", "last.has_ball", "last.player_id", "last.team"
        )
        .join(
            roster.select("player_id", "shirt_number", "role_name"), "player_id", "left"
        )
        .select(
            "match_id", "frame_id", F.when(F.col("has_ball"), caption).alias("owner")
        )
    )


def scoreboard_panels() -> list[Column]:
    """Return panel columns for ``compute_match_totals`` rows with an ``owner`` and a prediction."""
    template_args = {
        **{name: effective_setting(name) for name in SETTINGS},
        **{name: format_percent(F.coalesce(name, F.lit(0.0)), 0) for name in OUTPUTS},
        "goals_a": team_total("goals", "A"),
        "goals_b": team_total("goals", "B"),
        "shots_a": team_total("shots", "A"),
        "shots_b": team_total("shots", "B"),
        "red": tallies.progress_of("A"),
        "blue": tallies.progress_of("B"),
        "minute": tallies.current_minute(),
        "owner": F.coalesce("owner", F.lit(LOOSE_BALL_CAPTION)),
    }
    return [
        format_template(template, **template_args).alias(panel)
        for panel, template in SCOREBOARD_TEMPLATES.items()
    ]


def build_scoreboard(
    events: DataFrame,
    rules: DataFrame,
    tracking: DataFrame,
    roster: DataFrame,
    prediction_log: DataFrame,
) -> DataFrame:
    """Return the latest scoreboard for each match that has events."""
    return (
        tallies.compute_match_totals(
            tallies.compute_block_counts(events, tallies.LAST_EVENT_COLUMNS), rules
        )
        .join(get_latest_owners(tracking, roster), "match_id", "left")
        .join(get_latest_predictions(prediction_log), "match_id", "left")
        .select("match_id", *scoreboard_panels())
    )
