"""DuckDB SQL reference query for the training data used by the jobs in ``training``."""

from pitchframe.plans.shared_sql import WITH_ALL_ROWS

RECORDED_PASSES = f"""{WITH_ALL_ROWS}
SELECT match_id, seq, (outcome = 'completed')::INT AS pass_success, stamina, distance_goal,
    nearby_defenders, passing_accuracy, match_minute
FROM measured_events
WHERE outcome IN ('completed', 'intercepted') AND passing_accuracy IS NOT NULL
"""
