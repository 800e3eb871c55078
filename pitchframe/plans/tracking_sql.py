"""DuckDB SQL reference queries for the jobs in ``tracking``."""

from pitchframe.plans.shared_sql import (
    PASS_CHANCE,
    WITH_ALL_ROWS,
    distance_sql,
    clip_sql,
    match_minute_sql,
)

NEARBY_DEFENDERS = f"""{WITH_ALL_ROWS}
SELECT match_id, frame_id, player_id, nearby_defenders FROM pressed
"""

WITH_NEAREST_OPPONENTS = f"""{WITH_ALL_ROWS},
nearest AS (
    SELECT p.match_id, p.frame_id, p.player_id, o.player_id AS opponent_id,
        {distance_sql("p", "o")} AS opponent_distance
    FROM tracked p LEFT JOIN tracked o ON o.match_id = p.match_id AND o.frame_id = p.frame_id
        AND o.team <> p.team AND {distance_sql("p", "o")} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.match_id, p.frame_id, p.player_id
        ORDER BY opponent_distance, o.player_id) = 1)"""

NEAREST_OPPONENTS = f"{WITH_NEAREST_OPPONENTS} SELECT * FROM nearest"

_WITH_OPTIONS = f"""{WITH_ALL_ROWS},
located AS (SELECT * FROM tracked WHERE x + y IS NOT NULL),
choices AS (
    SELECT match_id, frame_id, p.player_id, m.player_id AS receiver_id, team,
        p.x + 0.55e0 * (m.x - p.x) AS x, p.y + 0.55e0 * (m.y - p.y) AS y,
        (m.x - p.x) * if(team = 'A', 1, -1) AS advance,
        max(advance) OVER (PARTITION BY match_id, frame_id, p.player_id) <= -20 AS is_fallback
    FROM located p JOIN located m USING (match_id, frame_id, team)
    WHERE p.has_ball AND m.player_id <> p.player_id
    QUALIFY advance > -20 OR is_fallback)"""

PASS_OPTIONS = f"{_WITH_OPTIONS} SELECT * EXCLUDE (team, x, y) FROM choices"

LIKELY_INTERCEPTORS = f"""{_WITH_OPTIONS},
tied AS (
    SELECT c.match_id, c.frame_id, c.player_id, receiver_id, o.player_id AS opponent_id,
        {distance_sql("c", "o")} AS gap
    FROM choices c LEFT JOIN located o
        ON o.match_id = c.match_id AND o.frame_id = c.frame_id AND o.team <> c.team
    QUALIFY gap IS NULL
        OR gap <= 1e-9 + min(gap)
            OVER (PARTITION BY c.match_id, c.frame_id, c.player_id, receiver_id))
SELECT match_id, frame_id, player_id, receiver_id, min(opponent_id) AS interceptor_id,
    arg_min(gap, opponent_id) AS interceptor_distance
FROM tied GROUP BY ALL
"""

ACTING_KEEPERS = """
SELECT match_id, frame_id, team, player_id AS keeper_id, abs(y - 340) AS centre_offset
FROM tracking WHERE y IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, frame_id, team ORDER BY centre_offset, player_id) = 1
"""

POSITION_HEATMAP = f"""{WITH_ALL_ROWS}
SELECT player_id, least(9, floor((x - 55) / 99))::INT AS cell_x,
    least(4, floor((y - 70) / 112))::INT AS cell_y, count(*) AS frame_count,
    count(*) FILTER (has_ball) AS ball_frames,
    count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS time_share
FROM tracked WHERE x BETWEEN 55 AND 1045 AND y BETWEEN 70 AND 630
GROUP BY player_id, cell_x, cell_y
"""

SELECT_CARRIER_FEATURES = """
SELECT match_id, frame_id, player_id, stamina, distance_goal, nearby_defenders, passing_accuracy,
    match_minute
FROM featured WHERE has_ball
"""

CARRIER_SITUATIONS = WITH_ALL_ROWS + SELECT_CARRIER_FEATURES

PASS_CHANCES = f"""{WITH_ALL_ROWS}
SELECT match_id, frame_id, player_id, nearby_defenders AS defenders, {PASS_CHANCE} AS pass_chance
FROM featured WHERE has_ball
"""

_WITH_FRAME_TIMES = f"""{WITH_ALL_ROWS},
timed AS (
    SELECT *, round(1000 * (elapsed_s - lag(elapsed_s, 1, elapsed_s)
        OVER (PARTITION BY match_id ORDER BY frame_id)))::BIGINT AS millis
    FROM owned)"""

WITH_DECISIONS = f"""{_WITH_FRAME_TIMES},
on_the_ball AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY frame_id) AS step
    FROM timed WHERE owner_id IS NOT NULL),
timers AS (
    SELECT match_id, step, 850::BIGINT AS timer FROM on_the_ball WHERE step = 1
    UNION ALL
    SELECT f.match_id, f.step, if(timer >= 850, 0, timer) + millis
    FROM timers t JOIN on_the_ball f ON f.match_id = t.match_id AND f.step = t.step + 1),
decisions AS (
    SELECT match_id, frame_id,
        row_number() OVER (PARTITION BY match_id ORDER BY step) AS decision_no,
        owner_id AS player_id, elapsed_s
    FROM timers JOIN on_the_ball USING (match_id, step) WHERE timer >= 850)"""

DECISION_FRAMES = f"{WITH_DECISIONS} SELECT * FROM decisions"

POSSESSION_SPELLS = f"""{WITH_ALL_ROWS},
marked AS (
    SELECT *,
        row_number() OVER play = 1 OR lag(owner_id) OVER play IS DISTINCT FROM owner_id AS starts
    FROM owned WINDOW play AS (PARTITION BY match_id ORDER BY frame_id)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY match_id ORDER BY frame_id) AS spell_no
    FROM marked)
SELECT match_id, spell_no, owner_id, team, min(frame_id) AS first_frame_id,
    max(frame_id) AS last_frame_id, count(*) AS frame_count,
    arg_max(elapsed_s, frame_id) - arg_min(elapsed_s, frame_id) AS duration_s
FROM numbered GROUP BY ALL
"""

POSSESSION_SHARES = f"""{_WITH_FRAME_TIMES}
SELECT match_id, sum(if(team = 'A' AND millis <= 2000, millis, 0)) / 1000 AS seconds_a,
    sum(if(team = 'B' AND millis <= 2000, millis, 0)) / 1000 AS seconds_b,
    sum(if(team IS NULL AND millis <= 2000, millis, 0)) / 1000 AS seconds_loose,
    seconds_a / nullif(seconds_a + seconds_b, 0) AS share_a
FROM timed GROUP BY match_id
"""

LATEST_PREDICTIONS = f"""{WITH_ALL_ROWS}
SELECT f.match_id, f.frame_id, p.frame_id AS prediction_frame_id,
    coalesce(pass_success_probability, 0) AS pass_success_probability,
    coalesce(goal_probability, 0) AS goal_probability, coalesce(fatigue_risk, 0) AS fatigue_risk,
    if(p.frame_id IS NULL, 'Building first read', caption) AS caption
FROM owned f ASOF LEFT JOIN (
    SELECT * FROM shown WHERE pass_success_probability + goal_probability + fatigue_risk IS NOT NULL
) p ON f.match_id = p.match_id AND f.frame_id >= p.frame_id
"""

LOW_STAMINA = """
SELECT DISTINCT match_id, frame_id, player_id, team, elapsed_s, stamina
FROM tracking WHERE stamina < 24
"""

_WITH_STEPS = f"""{WITH_ALL_ROWS},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER own AS step, elapsed_s - lag(elapsed_s) OVER own AS seconds,
        pow(x - lag(x) OVER own, 2) + pow(y - lag(y) OVER own, 2) AS squared
    FROM tracked WINDOW own AS (PARTITION BY match_id, player_id ORDER BY frame_id))"""

_NEXT_LEVEL = """coalesce(level + seconds * CASE
    WHEN squared IS NULL THEN 0 WHEN squared <= 3 THEN 1.4e0
    WHEN has_ball THEN -0.9e0 ELSE -0.42e0 END, stamina)"""

STAMINA_CURVES = f"""{_WITH_STEPS},
levels AS (
    SELECT match_id, frame_id, player_id, step, {clip_sql("stamina", "0", "100")} AS level
    FROM steps WHERE step = 1
    UNION ALL
    SELECT s.match_id, s.frame_id, s.player_id, s.step, {clip_sql(_NEXT_LEVEL, "0", "100")}
    FROM levels l JOIN steps s
        ON s.match_id = l.match_id AND s.player_id = l.player_id AND s.step = l.step + 1)
SELECT match_id, frame_id, player_id, level AS estimated_stamina FROM levels
"""

PLAYER_WORKLOADS = f"""{_WITH_STEPS}
SELECT match_id, player_id, count(*) AS frame_count,
    sum(if(counts, sqrt(squared), 0)) AS distance_px,
    sum(if(counts AND has_ball, sqrt(squared), 0)) AS distance_with_ball_px,
    sum(if(counts, seconds, 0)) AS tracked_s, distance_px / nullif(tracked_s, 0) AS mean_speed,
    min(stamina) AS min_stamina, count(*) FILTER (stamina < 24) AS exhausted_frames
FROM (SELECT *, squared IS NOT NULL AND round(seconds * 1000) BETWEEN 1 AND 2000 AS counts
    FROM steps)
GROUP BY match_id, player_id
"""

STAMINA_BY_PHASE = f"""{WITH_ALL_ROWS}
SELECT coalesce(role_name, 'unknown') AS role_name, (({match_minute_sql()} - 1) // 15)::INT AS phase,
    count(*) AS readings, avg(stamina) AS mean_stamina, avg((stamina < 24)::INT) AS exhausted_share
FROM tracked LEFT JOIN roster USING (player_id) LEFT JOIN match_rules USING (match_id)
WHERE stamina IS NOT NULL GROUP BY ALL
"""

STAMINA_READINGS = f"""{WITH_ALL_ROWS}
SELECT player_id, list(stamina ORDER BY stamina) AS readings
FROM tracked WHERE stamina IS NOT NULL GROUP BY player_id
"""

# A segment is a convex hull edge if every other point lies on it or to its left.
# Coordinates are scaled to integer thousandths of a pixel so the orientation test is exact.
TEAM_SHAPES = f"""{WITH_ALL_ROWS},
placed AS (
    SELECT match_id, frame_id, t.team, x, y,
        sqrt(pow(x - home_x, 2) + pow(y - home_y, 2)) AS strayed
    FROM tracked t LEFT JOIN roster USING (player_id)
    WHERE x BETWEEN 55 AND 1045 AND y BETWEEN 70 AND 630),
spots AS (
    SELECT DISTINCT match_id, frame_id, team, (x * 1000)::BIGINT AS x, (y * 1000)::BIGINT AS y
    FROM placed),
sides AS (
    SELECT match_id, frame_id, team, (p.x * q.y - q.x * p.y) / 2e6 AS swept
    FROM spots p JOIN spots q USING (match_id, frame_id, team)
        JOIN spots r USING (match_id, frame_id, team)
    GROUP BY match_id, frame_id, team, p.x, p.y, q.x, q.y
    HAVING bool_and([(q.x - p.x) * (r.y - p.y) - (q.y - p.y) * (r.x - p.x),
        (r.x - p.x) * (q.x - r.x) + (r.y - p.y) * (q.y - r.y)] >= [0, 0])),
hulls AS (SELECT match_id, frame_id, team, sum(swept) AS area FROM sides GROUP BY ALL),
shapes AS (
    SELECT match_id, frame_id, team, avg(abs(x - if(team = 'A', 55, 1045))) AS depth,
        max(x) - min(x) AS length, max(y) - min(y) AS width,
        sum(strayed) AS total_strayed, count(strayed) AS with_home
    FROM placed GROUP BY match_id, frame_id, team)
SELECT match_id, s.team,
    CASE WHEN o.team = s.team THEN 'attacking' WHEN o.team <> s.team THEN 'defending'
        ELSE 'loose' END AS phase,
    count(*) AS frame_count, avg(depth) AS mean_depth, avg(length) AS mean_length,
    avg(width) AS mean_width, avg(coalesce(area, 0)) AS mean_area,
    sum(total_strayed) / sum(with_home) AS mean_home_distance
FROM shapes s LEFT JOIN hulls USING (match_id, frame_id, team)
    JOIN owned o USING (match_id, frame_id)
GROUP BY ALL
"""


def _interpolate_sql(column: str, before: str, after: str) -> str:
    fraction = f"(elapsed_ms - {before}.millis) / ({after}.millis - {before}.millis)"
    return f"""CASE WHEN {before}.millis = elapsed_ms THEN {before}.{column}
        WHEN {after}.millis - {before}.millis <= 2000
        THEN {before}.{column} + {fraction} * ({after}.{column} - {before}.{column}) END"""


def _asof_join_sql(table: str, alias: str, operator: str) -> str:
    return f"""ASOF LEFT JOIN {table} {alias} ON t.match_id = {alias}.match_id
        AND t.player_id = {alias}.player_id AND elapsed_ms {operator} {alias}.millis"""


# Generate candidate ticks up to two seconds after each row, then as-of join each tick to the
# previous and next rows.
RESAMPLED_TRACKING = f"""{WITH_ALL_ROWS},
timed AS (SELECT *, round(elapsed_s * 1000)::BIGINT AS millis FROM tracked),
spots AS (SELECT * FROM timed WHERE x BETWEEN 55 AND 1045 AND y BETWEEN 70 AND 630),
readings AS (SELECT * FROM timed WHERE stamina BETWEEN 0 AND 100),
ticks AS (
    SELECT DISTINCT match_id, player_id, (millis // 200 + step) * 200 AS elapsed_ms
    FROM timed, range(11) AS steps(step))
SELECT t.match_id, t.player_id, elapsed_ms, latest.team,
    {_interpolate_sql("x", "a", "b")} AS x, {_interpolate_sql("y", "a", "b")} AS y,
    {_interpolate_sql("stamina", "c", "d")} AS stamina,
    latest.has_ball, a.millis <> elapsed_ms AS is_interpolated
FROM ticks t {_asof_join_sql("timed", "latest", ">=")}
    {_asof_join_sql("spots", "a", ">=")} {_asof_join_sql("spots", "b", "<=")}
    {_asof_join_sql("readings", "c", ">=")} {_asof_join_sql("readings", "d", "<=")}
WHERE b.millis - a.millis <= 2000
"""

BALL_TRACKS = f"""{WITH_ALL_ROWS},
spots AS (SELECT * FROM tracked WHERE x + y IS NOT NULL),
kicks AS (
    SELECT e.match_id, e.seq, e.frame_id, e.ts, a.x AS start_x, a.y AS start_y,
        if(outcome IN ('goal', 'wide'), if(e.team = 'A', 1071, 29), r.x) - a.x AS dx,
        if(outcome IN ('goal', 'wide'), end_y, r.y) - a.y AS dy, sqrt(dx * dx + dy * dy) AS way
    FROM played e
    LEFT JOIN spots a USING (match_id, frame_id, player_id)
    LEFT JOIN spots r ON r.match_id = e.match_id AND r.frame_id = e.frame_id
        AND r.player_id = receiver_id AND outcome IN ('completed', 'intercepted', 'blocked')
    WHERE action_type IN ('pass', 'shot')),
preceded AS (
    SELECT f.*,
        (SELECT max(seq) FROM kicks k WHERE k.match_id = f.match_id AND k.frame_id < f.frame_id)
            AS seq
    FROM owned f),
judged AS (
    SELECT f.match_id, f.frame_id, s.x, s.y, start_x, start_y, dx, dy,
        (epoch_us(f.ts) - epoch_us(k.ts)) / 1e6 AS flying,
        if(660 * flying < way, 660 * flying / way, 1) AS share,
        CASE WHEN owner_id IS NOT NULL THEN 'owned'
            WHEN flying BETWEEN 0 AND 2 AND way IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM owned o WHERE o.match_id = f.match_id AND o.owner_id IS NOT NULL
                    AND o.frame_id > k.frame_id AND o.frame_id < f.frame_id) THEN 'kicked'
            ELSE 'unknown' END AS ball_state
    FROM preceded f LEFT JOIN kicks k USING (match_id, seq)
    LEFT JOIN spots s
        ON s.match_id = f.match_id AND s.frame_id = f.frame_id AND s.player_id = owner_id)
SELECT match_id, frame_id, ball_state,
    CASE ball_state WHEN 'owned' THEN x WHEN 'kicked' THEN start_x + share * dx END AS ball_x,
    CASE ball_state WHEN 'owned' THEN y WHEN 'kicked' THEN start_y + share * dy END AS ball_y
FROM judged
"""
