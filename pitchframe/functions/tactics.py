"""Football heuristics for labelling situations and recommending strategies.

The formulas reference feature columns by name and return null if any feature they use is null,
NaN or infinite.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.numeric import (
    all_of,
    clip,
    finite_or_null,
    is_finite,
    sigmoid,
)

# A pass succeeds when this weighted sum, plus Gaussian noise, reaches the threshold.
PASS_SCORE_WEIGHTS = {
    "stamina": 0.36,
    "passing_accuracy": 0.56,
    "nearby_defenders": -8.7,
    "distance_goal": -0.23,
    "match_minute": -0.055,
}
PASS_NOISE_STDDEV = 1.5
PASS_SCORE_THRESHOLD = 35.0

# Intercept and weights for the log-odds that a shot results in a goal.
GOAL_LOGIT_BASE = 2.5
GOAL_LOGIT_WEIGHTS = {
    "stamina": 0.015,
    "passing_accuracy": 0.011,
    "distance_goal": -0.11,
    "nearby_defenders": -0.48,
    "match_minute": -0.004,
}

# Probabilities are clipped to these ranges so that no outcome is treated as certain.
GOAL_PROBABILITY_RANGE = (0.02, 0.96)
FATIGUE_RISK_RANGE = (0.02, 0.98)
PASS_CHANCE_RANGE = (0.35, 0.94)

FULL_STAMINA = 100.0
EXHAUSTION_THRESHOLD = 24.0

# Strategies in priority order, each with the inclusive minimum thresholds it requires.
STRATEGIES = (
    ("Slow tempo and recycle possession", {"fatigue": 0.74}),
    ("Shoot", {"goal": 0.58}),
    ("Quick one-touch pass", {"passing": 0.68, "defenders": 3}),
    ("Switch play", {"defenders": 4}),
    ("Forward pass", {"passing": 0.62}),
)
FALLBACK_STRATEGY = "Carry ball into space"


def _weighted_sum(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    return finite_or_null(
        sum(
            (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
        )
    )


def pass_score() -> Column:
    """Score how favourable the situation is for a pass, before adding noise."""
    return _weighted_sum(PASS_SCORE_WEIGHTS)


def pass_success(score: Column, noise: Column) -> Column:
    """Return 1 if ``score`` plus ``noise`` reaches the pass success threshold, else 0."""
    return (score + noise >= PASS_SCORE_THRESHOLD).cast("int")


def goal_probability() -> Column:
    """Estimate the probability that a shot from the situation results in a goal."""
    logit = _weighted_sum(GOAL_LOGIT_WEIGHTS, GOAL_LOGIT_BASE)
    return clip(sigmoid(logit), *GOAL_PROBABILITY_RANGE)


def fatigue_risk() -> Column:
    """Estimate fatigue risk, which increases with stamina used, time, pressure and distance."""
    stamina_term = 1.0 - F.col("stamina") / 100.0
    time_term = F.col("match_minute") / 132.0
    pressure_term = F.col("nearby_defenders") * 0.04
    distance_term = F.col("distance_goal") / 500.0
    return clip(
        finite_or_null(stamina_term + time_term + pressure_term + distance_term),
        *FATIGUE_RISK_RANGE,
    )


def pass_chance() -> Column:
    """Estimate the pass completion probability from accuracy, stamina and pressure only."""
    accuracy_term = F.col("passing_accuracy") / 100.0
    stamina_term = F.col("stamina") / 360.0
    pressure_term = F.col("nearby_defenders") * 0.08
    return clip(
        finite_or_null(accuracy_term + stamina_term - pressure_term), *PASS_CHANCE_RANGE
    )


def classify_pass(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 (predicted success) if ``probability`` is at least ``threshold``, else 0."""
    return (finite_or_null(probability) >= threshold).cast("int")


def is_exhausted(stamina: Column, threshold: float = EXHAUSTION_THRESHOLD) -> Column:
    """Return whether ``stamina`` is below the exhaustion threshold."""
    return stamina < threshold


def recommend_strategy(
    passing: Column, goal: Column, fatigue: Column, defenders: Column
) -> Column:
    """Return the first match in ``STRATEGIES`` or the fallback; null if any input is not finite."""
    inputs = {
        "passing": passing,
        "goal": goal,
        "fatigue": fatigue,
        "defenders": defenders,
    }
    candidates = (
        F.when(
            all_of(inputs[name] >= threshold for name, threshold in thresholds.items()),
            strategy,
        )
        for strategy, thresholds in STRATEGIES
    )
    all_finite = all_of(map(is_finite, inputs.values()))
    return F.when(all_finite, F.coalesce(*candidates, F.lit(FALLBACK_STRATEGY)))
