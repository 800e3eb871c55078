"""Jobs that process player tracking data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.operators import (
    ball,
    decisions,
    formation,
    possession,
    prediction_log,
    resampling,
    situations,
    spatial,
    stamina,
)
from pitchframe.session import resolve_output_dir
from pitchframe.sources.inputs import load, load_tables
from pitchframe.sources.tables import overwrite_table

# If a frame's rows are not co-located, all of them are shuffled to the keeper selection tasks.
_ROWS_PER_KEEPER_TASK = 4_000_000


def nearby_defenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nearby opponents of each player in each frame."""
    return spatial.nearby_defenders(load(spark, data_dir, "tracking"))


def nearest_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest opponent of each player in each frame."""
    return spatial.find_nearest_opponents(load(spark, data_dir, "tracking"))


def pass_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teammates each ball carrier can pass to."""
    return spatial.find_pass_options(load(spark, data_dir, "tracking"))


def likely_interceptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the opponent best placed to intercept each pass option."""
    return spatial.find_likely_interceptors(load(spark, data_dir, "tracking"))


def acting_keeper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's acting goalkeeper in each frame."""
    tracking = load(spark, data_dir, "tracking")
    min_partitions = tracking.count() // _ROWS_PER_KEEPER_TASK + 1
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return spatial.find_acting_keepers(tracking, partitions=num_partitions)


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of each player's pitch positions."""
    return spatial.build_position_heatmap(load(spark, data_dir, "tracking"))


def build_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five model features for the ball carrier in each frame."""
    tables = load_tables(spark, data_dir, "tracking", "roster", "match_rules")
    return situations.build_situations(*tables)


def pass_success_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ball carrier's pass completion probability."""
    return situations.pass_success_chance(
        *load_tables(spark, data_dir, "tracking", "roster")
    )


def decision_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frames in which the ball carrier is due to make a decision."""
    return decisions.find_decision_frames(load(spark, data_dir, "tracking"))


def possession_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each match into spells with a single ball owner or a loose ball."""
    return possession.build_possession_spells(load(spark, data_dir, "tracking"))


def possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's share of possession time per match."""
    return possession.compute_possession_share(load(spark, data_dir, "tracking"))


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tracking frame to the latest prediction displayed as of that frame."""
    tables = load_tables(spark, data_dir, "tracking", "prediction_log")
    return prediction_log.join_predictions_asof(*tables)


def low_stamina(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking rows in which a player is exhausted."""
    return stamina.filter_low_stamina(load(spark, data_dir, "tracking"))


def stamina_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's stamina over a match from their movement."""
    return stamina.estimate_stamina_curve(load(spark, data_dir, "tracking"))


def player_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running and exhaustion metrics per player and match."""
    return stamina.compute_player_workload(load(spark, data_dir, "tracking"))


def stamina_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stamina by role and 15-minute match phase."""
    return stamina.compute_stamina_by_phase(
        *load_tables(spark, data_dir, "tracking", "roster", "match_rules")
    )


def stamina_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's lower, median and upper stamina quantiles across all matches."""
    return stamina.estimate_stamina_quantiles(load(spark, data_dir, "tracking"))


def team_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's formation height, length, width and compactness by possession state."""
    return formation.compute_team_shape(
        *load_tables(spark, data_dir, "tracking", "roster")
    )


def resample_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample all tracking data to 5 Hz and overwrite the output table."""
    samples = resampling.resample(load(spark, data_dir, "tracking"))
    return overwrite_table(
        samples, resolve_output_dir(spark, out_dir, "resampled-tracking")
    )


def ball_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ball's location in each tracking frame: with a player, in flight or unknown."""
    return ball.compute_ball_trajectory(
        *load_tables(spark, data_dir, "tracking", "match_events")
    )
