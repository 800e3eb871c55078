"""Shared SQL fragments for the reference queries that define each job's expected output.

The queries run in DuckDB against views named after the tables. They use naive implementations,
such as self-joins, whole-match windows and recursion, and hard-code their own constants so that
they validate the Spark code independently.
"""

FEATURE_NAMES = (
    "stamina",
    "distance_goal",
    "nearby_defenders",
    "passing_accuracy",
    "match_minute",
)


def clip_sql(value: str, low: str, high: str) -> str:
    """Return SQL that clips ``value`` to the given bounds, preserving nulls."""
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"


def match_minute_sql(elapsed_expr: str = "elapsed_s") -> str:
    """Return SQL for the match minute at ``elapsed_expr``. Requires a ``match_seconds`` column."""
    raw_minute = (
        f"floor({elapsed_expr} / greatest(15, coalesce(match_seconds, 120)) * 90) + 1"
    )
    return f"({clip_sql(raw_minute, '1', '90')})::INT"


def strategy_sql(pass_prob_col: str = "pass_success_probability") -> str:
    """Return SQL for the recommended strategy, reading pass probability from ``pass_prob_col``."""
    return f"""CASE
        WHEN {pass_prob_col} + goal_probability + fatigue_risk + nearby_defenders IS NULL THEN NULL
        WHEN fatigue_risk >= 0.74e0 THEN 'Slow tempo and recycle possession'
        WHEN goal_probability >= 0.58e0 THEN 'Shoot'
        WHEN {pass_prob_col} >= 0.68e0 AND nearby_defenders >= 3 THEN 'Quick one-touch pass'
        WHEN nearby_defenders >= 4 THEN 'Switch play'
        WHEN {pass_prob_col} >= 0.62e0 THEN 'Forward pass'
        ELSE 'Carry ball into space' END"""


def distance_sql(left_alias: str, right_alias: str) -> str:
    """Return SQL for the Euclidean distance between two tracking rows."""
    return f"sqrt(pow({left_alias}.x - {right_alias}.x, 2) + pow({left_alias}.y - {right_alias}.y, 2))"


def scored_subquery(source: str, model_table: str = "newest") -> str:
    """Return a subquery adding ``model_id`` and the three predictions to ``source``, per model."""
    scaled_features = ", ".join(
        f"({name} - feature_means[{index}]) / feature_scales[{index}]"
        for index, name in enumerate(FEATURE_NAMES, start=1)
    )
    all_finite = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURE_NAMES)
    unit_params = """list_transform(layers, lambda layer: list_transform(layer.biases,
        lambda bias, unit: list_append(list_transform(layer.weights, lambda w: w[unit]), bias)))"""
    query = f"""SELECT r.*, model_id, units, CASE WHEN {all_finite} THEN [{scaled_features}] END AS signal
        FROM {source} r, (SELECT *, {unit_params} AS units FROM {model_table})"""
    for layer, activation in enumerate(
        ["greatest(0, {})"] * 3 + ["1 / (1 + exp(-{}))"], start=1
    ):
        unit_output = activation.format(
            "list_dot_product(unit, list_append(signal, 1))"
        )
        query = f"""SELECT * REPLACE (CASE WHEN signal IS NOT NULL
            THEN list_transform(units[{layer}], lambda unit: {unit_output}) END AS signal)
            FROM ({query})"""
    return f"""(SELECT * EXCLUDE (units, signal), signal[1] AS pass_success_probability,
        signal[2] AS goal_probability, signal[3] AS fatigue_risk FROM ({query}))"""


PASS_CHANCE = clip_sql(
    "(passing_accuracy / 100e0 + stamina / 360e0 - nearby_defenders * 0.08e0)",
    "0.35e0",
    "0.94e0",
)

GOAL_PROBABILITY = clip_sql(
    """(1 / (1 + exp(-(2.5e0 + stamina * 0.015e0 + passing_accuracy * 0.011e0
        - distance_goal * 0.11e0 - nearby_defenders * 0.48e0 - match_minute * 0.004e0))))""",
    "0.02e0",
    "0.96e0",
)

ADVICE_COLUMNS = f"""pass_success_probability, goal_probability, fatigue_risk,
    {strategy_sql()} AS recommended_strategy"""

_GOAL_DISTANCE = clip_sql(
    "(abs(if(p.team = 'A', 1045, 55) - p.x) / 990 * 55)", "1", "55"
)


def _build_common_ctes(row_filter: str) -> str:
    finite_features = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in FEATURE_NAMES
    )
    return f"""
WITH RECURSIVE
tracked AS (SELECT DISTINCT * EXCLUDE (received_at) FROM tracking WHERE {row_filter}),
played AS (SELECT DISTINCT * EXCLUDE (received_at) FROM match_events WHERE {row_filter}),
shown AS (SELECT DISTINCT * EXCLUDE (received_at) FROM prediction_log WHERE {row_filter}),
requests AS (SELECT DISTINCT request_id, match_id, {finite_features} FROM scoring_requests),
complete AS (SELECT * FROM situations WHERE COLUMNS(*) IS NOT NULL),
newest AS (SELECT * FROM predictors ORDER BY model_id DESC LIMIT 1),
settings AS (
    SELECT match_id, match_seconds,
        coalesce(red_target_score, 2) AS target_a, coalesce(blue_target_score, 1) AS target_b,
        coalesce(red_passes_per_goal, 4) AS due_a, coalesce(blue_passes_per_goal, 4) AS due_b
    FROM match_rules FULL JOIN (SELECT DISTINCT match_id FROM match_events) USING (match_id)),
owned AS (
    SELECT match_id, frame_id, ts, elapsed_s, min(player_id) FILTER (has_ball) AS owner_id,
        arg_min(team, player_id) FILTER (has_ball) AS team
    FROM tracked GROUP BY match_id, frame_id, ts, elapsed_s),
pressed AS (
    SELECT p.*, {_GOAL_DISTANCE} AS distance_goal,
        if(p.x + p.y IS NULL, NULL, (
            SELECT count(*) FROM tracked o
            WHERE o.match_id = p.match_id AND o.frame_id = p.frame_id AND o.team <> p.team
                AND {distance_sql("p", "o")} <= 155))::INT AS nearby_defenders
    FROM tracked p),
featured AS (
    SELECT pressed.*, passing_accuracy, roster.team AS roster_team, {match_minute_sql()} AS match_minute
    FROM pressed LEFT JOIN roster USING (player_id) LEFT JOIN match_rules USING (match_id)),
measured_events AS (
    SELECT played.*, roster_team, {", ".join(FEATURE_NAMES)}
    FROM played JOIN featured USING (match_id, frame_id, player_id)
    WHERE x + y + stamina IS NOT NULL)"""


# Common query prefixes: CTEs for the deduplicated feeds and the tables derived from them.
WITH_ALL_ROWS = _build_common_ctes("true")
WITH_ON_TIME_ROWS = _build_common_ctes("received_at <= ts + INTERVAL 10 MINUTE")
