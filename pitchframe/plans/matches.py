"""Jobs that compute per-event match state and publish match summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.operators import (
    boards,
    both_feeds,
    events,
    possession,
    tallies,
    timeline,
)
from pitchframe.session import resolve_output_dir
from pitchframe.sources.inputs import load, load_tables
from pitchframe.sources.tables import merge_table, overwrite_table


def _load_events_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "match_events", "match_rules")


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its actor, its receiver and its team's rules."""
    return events.enrich_events(
        *load_tables(spark, data_dir, "match_events", "roster", "match_rules")
    )


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score after each event."""
    return timeline.running_score(load(spark, data_dir, "match_events"))


def pass_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acting team's progress towards its next goal after each event."""
    return timeline.compute_pass_progress(*_load_events_and_rules(spark, data_dir))


def action_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's pass, shoot and carry priors, based on the team's pre-event state."""
    return timeline.compute_action_priors(*_load_events_and_rules(spark, data_dir))


def rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that violate the match rules."""
    return timeline.find_rule_violations(*_load_events_and_rules(spark, data_dir))


def full_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event that ends each match."""
    return timeline.find_full_time_events(*_load_events_and_rules(spark, data_dir))


def setup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match completion and duration by rule combination."""
    return timeline.compute_setup_outcomes(*_load_events_and_rules(spark, data_dir))


def possession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each match's events into possession chains, with the outcome of each chain."""
    return possession.build_possession_chains(load(spark, data_dir, "match_events"))


def team_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute both teams' statistics for every match and overwrite the output table."""
    stats = tallies.compute_team_stats(*_load_events_and_rules(spark, data_dir))
    return overwrite_table(stats, resolve_output_dir(spark, out_dir, "team-stats"))


def match_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each match into the summary table, keyed by ``match_id``."""
    summaries = tallies.build_match_summary(*_load_events_and_rules(spark, data_dir))
    return merge_table(
        summaries, resolve_output_dir(spark, out_dir, "match-summary"), ["match_id"]
    )


def event_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commentary line for each event."""
    roster = load(spark, data_dir, "roster")
    return boards.build_event_commentary(
        *_load_events_and_rules(spark, data_dir), roster
    )


def kick_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the caption and commentary line shown for each event while the ball is in flight."""
    roster = load(spark, data_dir, "roster")
    return boards.build_kick_commentary(
        *_load_events_and_rules(spark, data_dir), roster
    )


def goal_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the banner for each goal, including the final score if the goal ends the match."""
    return boards.build_goal_banners(*_load_events_and_rules(spark, data_dir))


def scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the latest scoreboard of each match as text."""
    display_inputs = load_tables(
        spark, data_dir, "tracking", "roster", "prediction_log"
    )
    return boards.build_scoreboard(
        *_load_events_and_rules(spark, data_dir), *display_inputs
    )


def match_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the scoreboard state at each tracking frame."""
    tracking = load(spark, data_dir, "tracking")
    return both_feeds.build_match_replay(
        tracking, *_load_events_and_rules(spark, data_dir)
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each change of ball owner to the pass or shot that caused it, and flag mismatches."""
    return both_feeds.reconcile_transfers(
        *load_tables(spark, data_dir, "tracking", "match_events")
    )
