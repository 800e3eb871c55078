"""DuckDB reference queries for the output of the ``live`` jobs after all input is processed."""

from pitchframe.plans.matches_sql import WITH_TEAM_TOTALS
from pitchframe.plans.shared_sql import (
    ADVICE_COLUMNS,
    WITH_ALL_ROWS,
    WITH_ON_TIME_ROWS,
    scored_subquery,
)
from pitchframe.plans.tracking_sql import SELECT_CARRIER_FEATURES

RECOMMENDATIONS = f"{WITH_ALL_ROWS} SELECT request_id, {ADVICE_COLUMNS} FROM {scored_subquery('requests')}"

ON_TIME_SITUATIONS = WITH_ON_TIME_ROWS + SELECT_CARRIER_FEATURES

LATEST_ADVICE = f"""{WITH_ON_TIME_ROWS},
last_carriers AS (
    SELECT * FROM featured WHERE has_ball AND x + y + stamina + passing_accuracy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY frame_id DESC, player_id) = 1)
SELECT match_id, frame_id, player_id, {ADVICE_COLUMNS} FROM {scored_subquery("last_carriers")}
"""

POSSESSION_SESSIONS = f"""{WITH_ON_TIME_ROWS},
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER play > INTERVAL 2 SECOND, true)
        OR lag(owner_id) OVER play IS DISTINCT FROM owner_id AS starts
    FROM owned WINDOW play AS (PARTITION BY match_id ORDER BY frame_id))
SELECT match_id, min(frame_id) AS first_frame_id, max(frame_id) AS last_frame_id, owner_id, team,
    count(*) AS frame_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY match_id ORDER BY frame_id) AS spell
    FROM marked)
GROUP BY match_id, spell, owner_id, team
"""

EXHAUSTION_EPISODES = f"""{WITH_ON_TIME_ROWS},
marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY match_id, player_id ORDER BY ts) AS pause
    FROM tracked WHERE stamina < 24)
SELECT match_id, player_id, min(frame_id) AS first_frame_id, max(frame_id) AS last_frame_id,
    count(*) AS readings, min(stamina) AS min_stamina
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 5 SECOND)
    OVER (PARTITION BY match_id, player_id ORDER BY ts) AS episode FROM marked)
GROUP BY match_id, player_id, episode
"""

TEAM_STATES = f"""{WITH_TEAM_TOTALS}
SELECT match_id, team, goals, passes, shots, wide, turnovers, progress,
    goals < if(team = 'A', s.target_a, s.target_b) AND progress >= if(team = 'A', due_a, due_b)
        AS ready_to_score, finished
FROM teams JOIN summaries USING (match_id) JOIN settings s USING (match_id)
    SEMI JOIN played USING (match_id)
"""

TEAM_ACTIVITY = f"""{WITH_ON_TIME_ROWS}
SELECT match_id, team, window_start, count(*) AS event_count,
    count(*) FILTER (outcome = 'completed') AS passes_completed,
    count(*) FILTER (action_type = 'shot') AS shots, count(*) FILTER (outcome = 'goal') AS goals,
    count(*) FILTER (outcome IN ('intercepted', 'blocked')) AS turnovers
FROM (SELECT *,
        time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM played)
GROUP BY ALL
"""

HOURLY_PASS_ACCURACY = f"""{WITH_ON_TIME_ROWS},
pairs AS (
    SELECT time_bucket(INTERVAL 1 HOUR, e.ts) AS hour_start, outcome = 'completed' AS arrived,
        pass_success_probability >= 0.5 AS called
    FROM played e JOIN shown p USING (match_id, frame_id)
    WHERE outcome IN ('completed', 'intercepted') AND called IS NOT NULL
        AND abs(epoch_us(e.ts) - epoch_us(p.ts)) <= 60_000_000)
SELECT hour_start, count(*) FILTER (called AND arrived) AS true_positives,
    count(*) FILTER (NOT called AND NOT arrived) AS true_negatives,
    count(*) FILTER (called AND NOT arrived) AS false_positives,
    count(*) FILTER (NOT called AND arrived) AS false_negatives,
    avg((called = arrived)::INT) AS pass_accuracy
FROM pairs GROUP BY hour_start
"""
