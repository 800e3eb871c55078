"""Declared schemas of the input tables, and the column names shared across the library."""

FEATURES = (
    "stamina",
    "distance_goal",
    "nearby_defenders",
    "passing_accuracy",
    "match_minute",
)
LABELS = ("pass_success", "goal_probability", "fatigue_risk")
OUTPUTS = ("pass_success_probability", "goal_probability", "fatigue_risk")

FRAME_KEY = ("match_id", "frame_id")
TRACKING_KEY = ("match_id", "frame_id", "player_id")
EVENT_KEY = ("match_id", "seq")

# CSV schema of a labelled situation, excluding its id.
DATASET = (
    "stamina int, distance_goal int, nearby_defenders int, passing_accuracy int, "
    "match_minute int, pass_success int, goal_probability double, fatigue_risk double"
)

TABLES = {
    "tracking": (
        "match_id bigint, frame_id bigint, player_id bigint, ts timestamp, elapsed_s double, "
        "team string, x double, y double, stamina double, has_ball boolean, received_at timestamp"
    ),
    "match_events": (
        "match_id bigint, seq bigint, frame_id bigint, ts timestamp, elapsed_s double, "
        "team string, player_id bigint, action_type string, outcome string, receiver_id bigint, "
        "end_y double, received_at timestamp"
    ),
    "prediction_log": (
        "match_id bigint, frame_id bigint, ts timestamp, pass_success_probability double, "
        "goal_probability double, fatigue_risk double, caption string, received_at timestamp"
    ),
    "roster": (
        "player_id bigint, team string, shirt_number int, role_name string, home_x double, "
        "home_y double, passing_accuracy double"
    ),
    "match_rules": (
        "match_id bigint, red_target_score int, blue_target_score int, red_passes_per_goal int, "
        "blue_passes_per_goal int, match_seconds double"
    ),
    "setup_answers": (
        "answer_id bigint, match_id bigint, prompt string, typed_text string, typed_at timestamp"
    ),
    "situations": f"situation_id bigint, {DATASET}",
    # Only the key column is read; it provides the ids for generated situations.
    "orders": "o_orderkey bigint",
    "dataset_lines": "file_id bigint, line_no bigint, line_text string",
    "scoring_requests": (
        "request_id bigint, match_id bigint, ts timestamp, stamina double, distance_goal double, "
        "nearby_defenders double, passing_accuracy double, match_minute double, "
        "received_at timestamp"
    ),
    "training_runs": (
        "run_id bigint, finished_at timestamp, metrics_json string, val_losses array<double>"
    ),
    "predictors": (
        "model_id bigint, saved_at timestamp, feature_means array<double>, "
        "feature_scales array<double>, "
        "layers array<struct<weights: array<array<double>>, biases: array<double>>>"
    ),
}

# Names and types of the metrics recorded for each training run.
METRICS = {
    "total_rows": "bigint",
    "training_rows": "bigint",
    "test_rows": "bigint",
    "pass_success_rows": "bigint",
    "pass_failure_rows": "bigint",
    "epochs_requested": "bigint",
    "epochs_trained": "bigint",
    "test_loss": "double",
    "test_mae": "double",
    "pass_accuracy": "double",
    "pass_precision": "double",
    "pass_recall": "double",
    "true_positives": "bigint",
    "true_negatives": "bigint",
    "false_positives": "bigint",
    "false_negatives": "bigint",
}
