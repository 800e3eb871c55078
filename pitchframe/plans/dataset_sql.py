"""DuckDB reference queries for the jobs in ``dataset``."""

from pitchframe.plans.shared_sql import (
    FEATURE_NAMES,
    GOAL_PROBABILITY,
    PASS_CHANCE,
    WITH_ALL_ROWS,
    clip_sql,
    strategy_sql,
)

EXPORTED_DATASET = "SELECT * EXCLUDE (situation_id) FROM situations"

DATASET_PREVIEW = "SELECT * FROM situations ORDER BY situation_id LIMIT 5"

IMPORTED_LINES = """
WITH fields AS (
    SELECT DISTINCT file_id, line_no,
        list_transform(string_split(line_text, ','),
            lambda field: trim(field, ' ' || chr(9) || chr(13))) AS f
    FROM dataset_lines WHERE line_text IS NOT NULL),
judged AS (
    SELECT file_id, line_no, list_transform(f, lambda field: try_cast(field AS DOUBLE)) AS v,
        CASE WHEN len(f) <> 8 THEN 'field_count'
            WHEN NOT regexp_full_match(array_to_string(f, ','),
                '(-?[0-9]+,){6}-?[0-9]+([.][0-9]+)?,-?[0-9]+([.][0-9]+)?') THEN 'not_number'
            WHEN v[1] BETWEEN 0 AND 100 AND v[2] BETWEEN 1 AND 55 AND v[3] BETWEEN 0 AND 5
                AND v[4] BETWEEN 0 AND 100 AND v[5] BETWEEN 1 AND 90 AND v[6] BETWEEN 0 AND 1
                AND v[7] BETWEEN 0 AND 1 AND v[8] BETWEEN 0 AND 1 THEN 'ok'
            ELSE 'out_of_range' END AS status
    FROM fields
    WHERE f <> [''] AND f <> ['stamina', 'distance_goal', 'nearby_defenders', 'passing_accuracy',
        'match_minute', 'pass_success', 'goal_probability', 'fatigue_risk'])
SELECT file_id, line_no, status, v[1]::INT AS stamina, v[2]::INT AS distance_goal,
    v[3]::INT AS nearby_defenders, v[4]::INT AS passing_accuracy, v[5]::INT AS match_minute,
    v[6]::INT AS pass_success, v[7] AS goal_probability, v[8] AS fatigue_risk
FROM (SELECT * REPLACE (if(status = 'ok', v, NULL) AS v) FROM judged)
"""

_FATIGUE = """(1 - stamina / 100 + match_minute / 132 + nearby_defenders * 0.04
    + distance_goal / 500)"""

GOAL_AND_FATIGUE_LABELS = f"""{WITH_ALL_ROWS}
SELECT request_id, {GOAL_PROBABILITY} AS goal_probability,
    {clip_sql(_FATIGUE, "0.02e0", "0.98e0")} AS fatigue_risk
FROM requests
"""

RULE_BASED_STRATEGIES = f"""
SELECT situation_id, {PASS_CHANCE} AS pass_chance, {strategy_sql("pass_chance")} AS recommended_strategy
FROM situations
"""

STRATEGY_MIX = f"""{WITH_ALL_ROWS}
SELECT phase, recommended_strategy, count(*) AS situation_count,
    count(*) / sum(count(*)) OVER (PARTITION BY phase) AS phase_share
FROM (SELECT floor((match_minute - 1) / 15)::INT AS phase, {PASS_CHANCE} AS pass_chance,
    {strategy_sql("pass_chance")} AS recommended_strategy FROM complete)
GROUP BY phase, recommended_strategy
"""


def _scale_sql(name: str) -> str:
    return f"if(min({name}) = max({name}), 1, stddev_pop({name}))"


SCALER = WITH_ALL_ROWS + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {index} AS feature_index, count(*) AS row_count,
        avg({name}) AS feature_mean, {_scale_sql(name)} AS feature_scale
    FROM complete""" for index, name in enumerate(FEATURE_NAMES))

_Z_SCORES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM complete))
        / (SELECT {_scale_sql(name)} FROM complete) AS z_{name}"""
    for name in FEATURE_NAMES
)

STANDARDIZED_FEATURES = f"{WITH_ALL_ROWS} SELECT request_id, {_Z_SCORES} FROM requests"

FEATURE_DRIFT = WITH_ALL_ROWS + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, train_min, train_max, train_mean,
        (SELECT count(*) - count({name}) FROM requests) AS unusable_count,
        (SELECT count({name}) FROM requests) AS live_count,
        (SELECT count(*) FROM requests WHERE {name} < train_min) AS below_count,
        (SELECT count(*) FROM requests WHERE {name} > train_max) AS above_count,
        (SELECT avg({name}) FROM requests) AS live_mean,
        ((SELECT avg({name}) FROM requests) - train_mean) / scale AS mean_shift
    FROM (SELECT min({name})::DOUBLE AS train_min, max({name})::DOUBLE AS train_max,
        avg({name}) AS train_mean, {_scale_sql(name)} AS scale FROM complete)"""
    for name in FEATURE_NAMES
)
