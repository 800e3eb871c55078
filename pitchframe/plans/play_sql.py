"""DuckDB reference queries for the jobs in ``play``."""

from pitchframe.plans.shared_sql import GOAL_PROBABILITY, PASS_CHANCE, WITH_ALL_ROWS
from pitchframe.plans.tracking_sql import ACTING_KEEPERS, WITH_NEAREST_OPPONENTS

PLAYER_TOTALS = f"""{WITH_ALL_ROWS},
parts AS (
    SELECT player_id AS id, match_id, action_type, outcome, NULL::VARCHAR AS taken FROM played
    UNION ALL SELECT receiver_id, match_id, NULL, NULL, outcome FROM played)
SELECT id AS player_id, count(DISTINCT match_id) AS match_count,
    count(*) FILTER (action_type = 'pass') AS passes,
    count(*) FILTER (outcome = 'completed') AS passes_completed,
    count(*) FILTER (action_type = 'shot') AS shots, count(*) FILTER (outcome = 'goal') AS goals,
    count(*) FILTER (outcome IN ('intercepted', 'blocked')) AS turnovers,
    count(*) FILTER (taken = 'completed') AS passes_received,
    count(*) FILTER (taken = 'intercepted') AS interceptions,
    count(*) FILTER (taken = 'blocked') AS blocks,
    passes_completed / nullif(count(outcome) FILTER (action_type = 'pass'), 0) AS completion_rate
FROM parts WHERE id IS NOT NULL GROUP BY id
"""

EXACT_ACTIVE_PLAYERS = """
WITH dated AS (SELECT *, timezone('UTC', ts)::DATE AS day FROM match_events),
seen AS (SELECT DISTINCT day, unnest([player_id, receiver_id]) AS id FROM dated)
SELECT event_day, match_count,
    (SELECT count(DISTINCT id) FROM seen WHERE day = event_day) AS day_players,
    (SELECT count(DISTINCT id) FROM seen WHERE event_day - day BETWEEN 0 AND 6) AS week_players,
    (SELECT count(DISTINCT id) FROM seen WHERE day <= event_day) AS total_players
FROM (SELECT day AS event_day, count(DISTINCT match_id) AS match_count FROM dated GROUP BY day)
"""

PASS_NETWORK = f"""{WITH_ALL_ROWS},
links AS (
    SELECT match_id, player_id AS passer_id, receiver_id, count(*) AS passes
    FROM played WHERE outcome = 'completed' AND player_id <> receiver_id GROUP BY ALL)
SELECT l.*, coalesce(back.passes, 0) AS return_passes,
    l.passes / sum(l.passes) OVER (PARTITION BY l.match_id, l.passer_id) AS passer_share
FROM links l LEFT JOIN links back ON back.match_id = l.match_id
    AND back.passer_id = l.receiver_id AND back.receiver_id = l.passer_id
"""

COMPLETION_BY_PRESSURE = f"""{WITH_ALL_ROWS}
SELECT nearby_defenders AS defenders, stamina < 24 AS exhausted, count(*) AS passes,
    count(*) FILTER (outcome = 'completed') AS passes_completed,
    count(DISTINCT player_id) AS passers, avg((outcome = 'completed')::INT) AS completion_rate
FROM measured_events WHERE outcome IN ('completed', 'intercepted') GROUP BY ALL
"""

TOP_PASSERS = f"""{WITH_ALL_ROWS},
records AS (
    SELECT roster_team, player_id, count(*) AS passes,
        count(*) FILTER (outcome = 'completed') AS passes_completed,
        sum({PASS_CHANCE}) AS expected_passes
    FROM measured_events
    WHERE outcome IN ('completed', 'intercepted') AND passing_accuracy IS NOT NULL GROUP BY ALL)
SELECT roster_team AS team, row_number() OVER (PARTITION BY roster_team
        ORDER BY round(passes_completed - expected_passes, 6) DESC, player_id)::INT AS place,
    player_id, passes, passes_completed, expected_passes
FROM records QUALIFY place <= 20
"""

PASS_CALIBRATION = f"""{WITH_ALL_ROWS}
SELECT least(9, floor(p * 10))::INT AS probability_bin, count(*) AS passes,
    avg(p) AS mean_probability, avg(y) AS completion_rate, avg((p - y) ** 2) AS brier_score
FROM (SELECT pass_success_probability AS p, (outcome = 'completed')::INT AS y
    FROM played JOIN shown USING (match_id, frame_id)
    WHERE outcome IN ('completed', 'intercepted') AND p IS NOT NULL)
GROUP BY ALL
"""

SHOTS_ON_TARGET = """
SELECT DISTINCT match_id, seq, team, outcome,
    if(outcome = 'blocked', NULL, abs(end_y - 340)) AS centre_offset,
    centre_offset <= 58 AS on_target
FROM match_events WHERE action_type = 'shot'
"""

SHOT_BLOCKERS = f"""{WITH_NEAREST_OPPONENTS}
SELECT match_id, seq, receiver_id AS recorded_id, opponent_id AS nearest_id,
    opponent_distance AS nearest_distance, receiver_id = opponent_id AS agrees
FROM played LEFT JOIN nearest USING (match_id, frame_id, player_id) WHERE outcome = 'blocked'
"""

WIDE_SHOT_RESTARTS = f"""{WITH_ALL_ROWS},
restarts AS (
    SELECT e.match_id, seq, if(e.team = 'A', 'B', 'A') AS team, t.frame_id, t.player_id
    FROM played e LEFT JOIN tracked t ON t.match_id = e.match_id AND t.team <> e.team AND has_ball
        AND t.ts > e.ts AND t.ts <= e.ts + INTERVAL 5 SECOND
    WHERE outcome = 'wide'
    QUALIFY row_number() OVER (PARTITION BY e.match_id, seq ORDER BY t.frame_id, t.player_id) = 1)
SELECT match_id, seq, team, frame_id AS restart_frame_id, keeper_id, player_id AS recorded_id,
    keeper_id = player_id AS agrees
FROM restarts LEFT JOIN ({ACTING_KEEPERS}) USING (match_id, frame_id, team)
"""

EXPECTED_GOALS = f"""{WITH_ALL_ROWS}
SELECT match_id, team, count(*) AS shots, count(*) FILTER (outcome = 'goal') AS goals,
    sum({GOAL_PROBABILITY}) AS expected_goals
FROM measured_events WHERE action_type = 'shot' AND passing_accuracy IS NOT NULL GROUP BY ALL
"""

# Fixed-point iteration from zero converges to the least fixed point.
ZONE_THREATS = f"""{WITH_ALL_ROWS},
placed AS (
    SELECT e.*, CASE WHEN x BETWEEN 55 AND 1045 AND y BETWEEN 70 AND 630
        THEN least(9, floor(abs(if(e.team = 'A', 1045, 55) - x) / 99)) * 5
            + least(4, floor((y - 70) / 112)) END::INT AS cell
    FROM played e LEFT JOIN tracked USING (match_id, frame_id, player_id)),
moves AS MATERIALIZED (
    SELECT cell, if(outcome = 'goal', 1, 0) AS goal,
        CASE WHEN (action_type = 'carry' OR outcome = 'completed') AND lead(team) OVER play = team
            THEN lead(cell) OVER play END AS next_cell
    FROM placed WINDOW play AS (PARTITION BY match_id ORDER BY seq) QUALIFY cell IS NOT NULL),
cells AS MATERIALIZED (
    SELECT cell, count(*) AS event_count, sum(goal)::BIGINT AS goals FROM moves GROUP BY cell),
threats AS (
    SELECT 0 AS depth, cell, 0e0 AS threat FROM cells
    UNION ALL
    SELECT depth + 1, m.cell, avg(goal + if(next_cell IS NULL, 0, threat))
    FROM threats t JOIN moves m ON t.cell = coalesce(next_cell, m.cell)
    WHERE depth < 500 GROUP BY ALL)
SELECT cell // 5 AS zone_x, cell % 5 AS zone_y, event_count, goals, threat
FROM cells JOIN threats USING (cell) WHERE depth = 500
"""
