"""Lookups and calibration metrics for the predictions displayed during matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.numeric import all_of, indicator
from pitchframe.operators.running import LastNonNull, with_running_aggregates
from pitchframe.schemas import EVENT_KEY, FRAME_KEY, OUTPUTS

PLACEHOLDER_CAPTION = "Building first read"


def _filter_complete_predictions(log: DataFrame) -> DataFrame:
    return log.filter(all_of(F.col(name).isNotNull() for name in OUTPUTS))


def get_latest_predictions(log: DataFrame) -> DataFrame:
    """Return each match's latest prediction in which all three outputs are non-null."""
    return (
        _filter_complete_predictions(log)
        .groupBy("match_id")
        .agg(*(F.max_by(name, "frame_id").alias(name) for name in OUTPUTS))
    )


def join_predictions_asof(tracking: DataFrame, log: DataFrame) -> DataFrame:
    """As-of join each tracked frame to the latest complete prediction at or before it.

    Frames before a match's first prediction default to zeros and ``PLACEHOLDER_CAPTION``.
    """
    prediction = F.struct("frame_id", *OUTPUTS, "caption").alias("prediction")
    predictions = _filter_complete_predictions(log).select(
        *FRAME_KEY, F.lit(False).alias("is_frame"), prediction
    )
    frames = tracking.select(*FRAME_KEY, F.lit(True).alias("is_frame")).distinct()
    # A prediction sorts before the frame with the same frame_id, so the join is inclusive.
    forward_filled = with_running_aggregates(
        predictions.unionByName(frames, allowMissingColumns=True),
        ["match_id"],
        ["frame_id", "is_frame"],
        through={"shown": LastNonNull(F.col("prediction"))},
    )
    latest = F.col("shown")
    return forward_filled.filter("is_frame").select(
        *FRAME_KEY,
        latest["frame_id"].alias("prediction_frame_id"),
        *(F.coalesce(latest[name], F.lit(0.0)).alias(name) for name in OUTPUTS),
        F.when(latest.isNull(), PLACEHOLDER_CAPTION)
        .otherwise(latest["caption"])
        .alias("caption"),
    )


def compute_pass_calibration(
    log: DataFrame, events: DataFrame, bins: int = 10
) -> DataFrame:
    """Compare predicted pass probabilities with same-frame pass outcomes, per probability bin."""
    probability = F.col("pass_success_probability")
    completed = F.col("completed")
    predictions = (
        log.filter(probability.isNotNull()).select(*FRAME_KEY, probability).distinct()
    )
    passes = (
        events.filter(actions.is_resolved_pass())
        .select(
            *EVENT_KEY, "frame_id", indicator(actions.is_completed()).alias("completed")
        )
        .distinct()
    )
    probability_bin = F.least(F.floor(probability * bins), F.lit(bins - 1)).cast("int")
    return (
        passes.join(predictions, list(FRAME_KEY))
        .groupBy(probability_bin.alias("probability_bin"))
        .agg(
            F.count("*").alias("passes"),
            F.avg(probability).alias("mean_probability"),
            F.avg(completed).alias("completion_rate"),
            F.avg((probability - completed) ** 2).alias("brier_score"),
        )
    )
