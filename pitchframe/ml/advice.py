"""Model recommendations for recorded matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.clock import match_minute
from pitchframe.functions.geometry import PITCH, Pitch
from pitchframe.ml.predictor import Predictor
from pitchframe.ml.scoring import ADVICE_OUTPUTS, with_advice, deduplicate_requests
from pitchframe.operators.dataset import has_features
from pitchframe.operators.nearest import knn_join
from pitchframe.operators.situations import (
    event_situations,
    measured_decisions,
    with_minute,
)
from pitchframe.schemas import EVENT_KEY, FEATURES, TRACKING_KEY


def match_advice(
    tracking: DataFrame,
    roster: DataFrame,
    rules: DataFrame,
    predictor: Predictor,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Return advice for the ball carrier at each decision point, or null if a feature is missing."""
    situations = with_minute(measured_decisions(tracking, roster, pitch), rules)
    return with_advice(situations, predictor).select(*TRACKING_KEY, *ADVICE_OUTPUTS)


def advice_at_match_length(
    tracking: DataFrame,
    roster: DataFrame,
    match_seconds: float,
    predictor: Predictor,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Return ``match_advice`` for a fixed match length, plus ``match_minute`` and ``usable``."""
    minute = match_minute(F.col("elapsed_s"), F.lit(float(match_seconds)))
    situations = measured_decisions(tracking, roster, pitch).withColumn(
        "match_minute", minute
    )
    usable = has_features().alias("usable")
    return with_advice(situations, predictor).select(
        *TRACKING_KEY, "match_minute", usable, *ADVICE_OUTPUTS
    )


def compare_advice_to_actions(
    events: DataFrame,
    tracking: DataFrame,
    roster: DataFrame,
    rules: DataFrame,
    predictor: Predictor,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Count events, successes and turnovers by recommended strategy and actual action."""
    return (
        with_advice(event_situations(events, tracking, roster, rules, pitch), predictor)
        .groupBy("recommended_strategy", "action_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(actions.is_completed() | actions.is_goal()).alias("successes"),
            F.count_if(actions.is_turnover()).alias("turnovers"),
        )
    )


def find_similar_plays(
    requests: DataFrame, plays: DataFrame, predictor: Predictor, count: int = 5
) -> DataFrame:
    """Find the ``count`` nearest ``event_situations`` for each request with all five features.

    The search spans all matches and uses the predictor's feature scales. Ties are broken by match
    and ``seq``. Each result includes the play's action type and outcome.
    """
    point = F.array(*(F.col(name).cast("double") for name in FEATURES)).alias("point")
    valid_requests = deduplicate_requests(requests).filter(has_features())
    candidate = F.struct(*EVENT_KEY, "action_type", "outcome").alias("candidate")
    neighbours = knn_join(
        valid_requests.select(F.col("request_id").alias("query_id"), point),
        plays.filter(has_features()).select(candidate, point),
        predictor.scaler.scales,
        count,
    )
    return neighbours.select(
        F.col("query_id").alias("request_id"),
        F.col("rank").alias("neighbour_no"),
        *(f"candidate.{name}" for name in EVENT_KEY),
        F.col("distance").alias("feature_distance"),
        "candidate.action_type",
        "candidate.outcome",
    )
