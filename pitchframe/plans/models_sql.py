"""DuckDB reference queries for the jobs in ``models``."""

from pitchframe.plans.shared_sql import (
    ADVICE_COLUMNS,
    FEATURE_NAMES,
    WITH_ALL_ROWS,
    scored_subquery,
    strategy_sql,
)
from pitchframe.plans.tracking_sql import WITH_DECISIONS

_ACTUALS = "* RENAME (goal_probability AS actual_goal, fatigue_risk AS actual_fatigue)"

_ERRORS = """(pass_success_probability >= 0.5)::INT AS called,
    pass_success_probability - pass_success AS pass_error,
    goal_probability - actual_goal AS goal_error, fatigue_risk - actual_fatigue AS fatigue_error"""

_CLASSIFICATION_RATES = """count(*) FILTER (called = pass_success) / greatest(1, count(called)) AS pass_accuracy,
    count(*) FILTER (called + pass_success = 2) / greatest(1, sum(called)) AS pass_precision,
    count(*) FILTER (called + pass_success = 2) / greatest(1, sum(pass_success)) AS pass_recall"""

_MEAN_ERRORS = """avg((pass_error ** 2 + goal_error ** 2 + fatigue_error ** 2) / 3) AS loss,
    avg((abs(pass_error) + abs(goal_error) + abs(fatigue_error)) / 3) AS mae"""


def _with_errors(model_table: str) -> str:
    return f"""{WITH_ALL_ROWS},
    labelled AS (SELECT {_ACTUALS} FROM complete),
    errors AS (SELECT *, {_ERRORS} FROM {scored_subquery("labelled", model_table)})"""


SCORED_REQUESTS = f"""{WITH_ALL_ROWS}
SELECT request_id, match_id, {ADVICE_COLUMNS} FROM {scored_subquery("requests")}
"""

BATCH_PREDICTIONS = f"""{WITH_ALL_ROWS}
SELECT situation_id, pass_success_probability, goal_probability, fatigue_risk,
    (pass_success_probability >= 0.5)::INT AS predicted_pass, pass_success AS actual_pass_success,
    actual_goal AS actual_goal_probability, actual_fatigue AS actual_fatigue_risk
FROM {scored_subquery(f"(SELECT {_ACTUALS} FROM situations)")}
"""

MATCH_ADVICE = f"""{WITH_DECISIONS},
moments AS (SELECT * FROM featured SEMI JOIN decisions USING (match_id, frame_id, player_id))
SELECT match_id, frame_id, player_id, {ADVICE_COLUMNS} FROM {scored_subquery("moments")}
"""

ADVICE_VS_ACTION = f"""{WITH_ALL_ROWS}
SELECT {strategy_sql()} AS recommended_strategy, action_type, count(*) AS event_count,
    count(*) FILTER (outcome IN ('completed', 'goal')) AS successes,
    count(*) FILTER (outcome IN ('intercepted', 'blocked')) AS turnovers
FROM {scored_subquery("measured_events")} WHERE passing_accuracy IS NOT NULL GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""{_with_errors("predictors")}
SELECT model_id, count(called) AS row_count,
    count(*) FILTER (called = 1 AND pass_success = 1) AS true_positives,
    count(*) FILTER (called = 0 AND pass_success = 0) AS true_negatives,
    count(*) FILTER (called = 1 AND pass_success = 0) AS false_positives,
    count(*) FILTER (called = 0 AND pass_success = 1) AS false_negatives, {_CLASSIFICATION_RATES}
FROM predictors LEFT JOIN errors USING (model_id) GROUP BY model_id
"""

REGRESSION_METRICS = f"""{_with_errors("predictors")}
SELECT model_id, count(called) AS row_count, {_MEAN_ERRORS}, avg(abs(pass_error)) AS pass_mae,
    avg(abs(goal_error)) AS goal_mae, avg(abs(fatigue_error)) AS fatigue_mae
FROM predictors LEFT JOIN errors USING (model_id) GROUP BY model_id
"""

EXACT_ROC_AUC = f"""{_with_errors("predictors")},
ranked AS (
    SELECT model_id, pass_success, (rank() OVER scores + count(*) OVER scores) / 2 AS middle_rank
    FROM errors WINDOW scores AS (PARTITION BY model_id ORDER BY pass_success_probability))
SELECT model_id, count(*) FILTER (pass_success = 1) AS positives,
    count(*) FILTER (pass_success = 0) AS negatives,
    (sum(middle_rank * pass_success) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_area
FROM predictors LEFT JOIN ranked USING (model_id) GROUP BY model_id
"""

METRICS_BY_SLICE = f"""{_with_errors("newest")}
SELECT coalesce(nearby_defenders::VARCHAR, 'all') AS defenders,
    coalesce(quarter::VARCHAR, 'all') AS phase, count(*) AS row_count, {_CLASSIFICATION_RATES}, {_MEAN_ERRORS}
FROM (SELECT *, floor((match_minute - 1) / 15)::INT AS quarter FROM errors)
GROUP BY CUBE (nearby_defenders, quarter) HAVING count(*) > 0
"""

_MASKED_FEATURES = " UNION ALL ".join(f"""SELECT '{name}' AS feature,
        * REPLACE ((SELECT feature_means[{index}] FROM newest) AS {name})
    FROM widened""" for index, name in enumerate(FEATURE_NAMES, start=1))

_LOSS_PER_LABEL = """unnest(['pass_success', 'goal_probability', 'fatigue_risk']) AS label_name,
    unnest([avg(pass_error ** 2), avg(goal_error ** 2), avg(fatigue_error ** 2)])"""

FEATURE_IMPORTANCE = f"""{_with_errors("newest")},
widened AS (
    SELECT * REPLACE ({", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURE_NAMES)})
    FROM labelled),
masked AS ({_MASKED_FEATURES}),
masked_losses AS (
    SELECT feature, {_LOSS_PER_LABEL} AS masked_loss
    FROM (SELECT unnest({list(FEATURE_NAMES)}) AS feature)
    LEFT JOIN (SELECT feature, {_ERRORS} FROM {scored_subquery("masked")}) USING (feature) GROUP BY feature),
base_losses AS (SELECT {_LOSS_PER_LABEL} AS base_loss FROM errors)
SELECT feature, label_name, base_loss, masked_loss, masked_loss - base_loss AS loss_increase
FROM masked_losses JOIN base_losses USING (label_name)
"""

STRATEGY_CHANGES = f"""{WITH_ALL_ROWS},
previous AS (SELECT * FROM predictors ORDER BY model_id DESC LIMIT 1 OFFSET 1)
SELECT old_strategy, new_strategy, count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old_strategy) AS old_share
FROM (SELECT request_id, {strategy_sql()} AS old_strategy FROM {scored_subquery("requests", "previous")})
JOIN (SELECT request_id, {strategy_sql()} AS new_strategy FROM {scored_subquery("requests")}) USING (request_id)
WHERE old_strategy IS NOT NULL GROUP BY old_strategy, new_strategy
"""

_SQUARED_DISTANCE = " + ".join(
    f"pow((r.{name} - p.{name}) / feature_scales[{index}], 2)"
    for index, name in enumerate(FEATURE_NAMES, start=1)
)

# Brute-force nearest neighbour search: cross join all requests with all plays.
SIMILAR_PLAYS = f"""{WITH_ALL_ROWS},
measured AS (
    SELECT request_id, p.match_id, seq, sqrt({_SQUARED_DISTANCE}) AS feature_distance,
        action_type, outcome
    FROM requests r, measured_events p, newest WHERE feature_distance IS NOT NULL)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(feature_distance, 9), match_id, seq
    )::INT AS neighbour_no,
    match_id, seq, feature_distance, action_type, outcome
FROM measured QUALIFY neighbour_no <= 5
"""
