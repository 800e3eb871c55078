"""Jobs that compute player, passing and shooting metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.operators import centrality, events, passing, prediction_log, shooting
from pitchframe.sources.inputs import load, load_tables


def _load_events_and_tracking(
    spark: SparkSession, data_dir: str, *others: str
) -> list[DataFrame]:
    return load_tables(spark, data_dir, "match_events", "tracking", *others)


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's attacking and defensive statistics across all matches."""
    return events.compute_player_totals(load(spark, data_dir, "match_events"))


def active_players_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct player counts."""
    return events.estimate_daily_active_players(load(spark, data_dir, "match_events"))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed passes for each passer-receiver pair in each match."""
    return passing.build_pass_network(load(spark, data_dir, "match_events"))


def pass_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in the network of completed passes."""
    return centrality.pass_network_rank(load(spark, data_dir, "match_events"))


def pass_completion_by_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass completion rates by defensive pressure and exhaustion."""
    return passing.compute_completion_by_pressure(
        *_load_events_and_tracking(spark, data_dir)
    )


def top_passers_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top 20 players by pass completions over expected."""
    return passing.rank_passers_over_expected(
        *_load_events_and_tracking(spark, data_dir, "roster")
    )


def logged_pass_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of logged pass probabilities against actual outcomes."""
    tables = load_tables(spark, data_dir, "prediction_log", "match_events")
    return prediction_log.compute_pass_calibration(*tables)


def shot_on_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each shot crossed the line inside the goal mouth."""
    return shooting.flag_shots_on_target(load(spark, data_dir, "match_events"))


def shot_blocker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each blocked shot's recorded blocker with the one inferred from tracking."""
    return shooting.find_shot_blockers(*_load_events_and_tracking(spark, data_dir))


def wide_shot_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player who restarts play after each wide shot."""
    return shooting.find_wide_shot_restarts(*_load_events_and_tracking(spark, data_dir))


def expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's goals with its expected goals (summed shot goal probabilities)."""
    return shooting.compute_expected_goals(
        *_load_events_and_tracking(spark, data_dir, "roster", "match_rules")
    )


def zone_goal_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an attack from each pitch zone ends in a goal."""
    return shooting.compute_zone_goal_threat(
        *_load_events_and_tracking(spark, data_dir)
    )
