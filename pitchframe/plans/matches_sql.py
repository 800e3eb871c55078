"""DuckDB reference queries for the jobs in ``matches``."""

from pitchframe.plans.shared_sql import WITH_ALL_ROWS, match_minute_sql

_WITH_STATES = f"""{WITH_ALL_ROWS},
scores AS (
    SELECT *, if(team = 'A', 'Red', 'Blue') AS side, if(team = 'A', 'Blue', 'Red') AS other_side,
        if(team = 'A', target_a, target_b) AS target, if(team = 'A', due_a, due_b) AS due,
        count(*) FILTER (outcome = 'goal' AND team = 'A') OVER so_far AS score_a,
        count(*) FILTER (outcome = 'goal' AND team = 'B') OVER so_far AS score_b,
        if(team = 'A', score_a, score_b) AS goals,
        goals - if(outcome = 'goal', 1, 0) AS goals_before
    FROM played JOIN settings USING (match_id)
    WINDOW so_far AS (PARTITION BY match_id ORDER BY seq)),
states AS (
    SELECT *, count(*) FILTER (outcome = 'completed')
            OVER (PARTITION BY match_id, team, goals ORDER BY seq) AS streak,
        if(goals < target, streak, 0) AS progress,
        count(*) FILTER (outcome = 'completed') OVER (PARTITION BY match_id, team, goals_before
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak_before,
        score_a >= target_a AND score_b >= target_b AS is_over,
        lag(score_a, 1, 0) OVER so_far >= target_a
            AND lag(score_b, 1, 0) OVER so_far >= target_b AS was_over
    FROM scores WINDOW so_far AS (PARTITION BY match_id ORDER BY seq))"""

ENRICHED_EVENTS = f"""{_WITH_STATES}
SELECT match_id, seq, side AS team_name, if(e.team = 'A', 1, -1) AS attack_direction,
    a.shirt_number AS actor_number, a.role_name AS actor_role, a.passing_accuracy AS actor_accuracy,
    r.team AS receiver_team, r.shirt_number AS receiver_number, r.role_name AS receiver_role,
    target AS target_score, due AS passes_per_goal, {match_minute_sql()} AS match_minute
FROM scores e LEFT JOIN roster a ON a.player_id = e.player_id
    LEFT JOIN roster r ON r.player_id = e.receiver_id
"""

RUNNING_SCORES = f"{_WITH_STATES} SELECT match_id, seq, score_a, score_b FROM scores"

PASS_PROGRESS = f"""{_WITH_STATES}
SELECT match_id, seq, team, goals, progress, goals < target AND progress >= due AS ready_to_score
FROM states
"""

ACTION_PRIORS = f"""{_WITH_STATES}
SELECT match_id, seq, action_type, priors.*
FROM states JOIN (
    VALUES ('target_reached', 0.58e0, 0.12e0, 0.30e0), ('building', 0.70e0, 0.12e0, 0.18e0),
        ('ready', 0.12e0, 0.76e0, 0.12e0)
) priors(team_state, pass_prior, shoot_prior, carry_prior)
ON team_state = CASE WHEN goals_before >= target THEN 'target_reached'
    WHEN streak_before < due THEN 'building' ELSE 'ready' END
"""

RULE_VIOLATIONS = f"""{_WITH_STATES}
SELECT match_id, seq, team, CASE WHEN was_over THEN 'after_full_time'
    WHEN outcome = 'goal' AND goals_before >= target THEN 'goal_over_target'
    WHEN outcome = 'goal' AND streak_before < due THEN 'early_goal'
    WHEN action_type IN ('pass', 'carry') AND goals_before < target AND streak_before >= due
        THEN 'ready_without_shot' END AS breach
FROM states WHERE breach IS NOT NULL
"""

_WITH_ENDINGS = f"""{_WITH_STATES},
endings AS (
    SELECT s.*, s.target_a <= 0 AND s.target_b <= 0 AS never_began,
        never_began OR e.seq IS NOT NULL AS finished, e.seq AS full_time_seq,
        if(never_began, 0, e.elapsed_s) AS elapsed_s,
        (SELECT count(*) FROM played p
            WHERE p.match_id = s.match_id AND (never_began OR p.seq > e.seq)) AS events_after
    FROM settings s
    LEFT JOIN (SELECT * FROM states WHERE is_over AND NOT was_over) e USING (match_id))"""

FULL_TIMES = f"""{_WITH_ENDINGS}
SELECT match_id, finished, full_time_seq, elapsed_s, events_after FROM endings
"""

SETUP_OUTCOMES = f"""{_WITH_ENDINGS}
SELECT target_a AS red_target_score, target_b AS blue_target_score, due_a AS red_passes_per_goal,
    due_b AS blue_passes_per_goal, count(*) AS match_count,
    count(*) FILTER (finished) AS finished_count, avg(elapsed_s) AS mean_length_s,
    max(elapsed_s) AS max_length_s
FROM endings SEMI JOIN played USING (match_id) GROUP BY ALL
"""

POSSESSION_CHAINS = f"""{WITH_ALL_ROWS},
marked AS (
    SELECT *, lag(team) OVER play IS DISTINCT FROM team OR lag(action_type) OVER play = 'shot'
        OR lag(outcome) OVER play = 'intercepted' AS starts
    FROM played WINDOW play AS (PARTITION BY match_id ORDER BY seq)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY match_id ORDER BY seq) AS chain_no
    FROM marked)
SELECT match_id, chain_no, team, min(seq) AS first_seq, max(seq) AS last_seq,
    count(*) AS event_count, count(*) FILTER (outcome = 'completed') AS passes_completed,
    count(DISTINCT player_id) AS player_count,
    arg_max(elapsed_s, seq) - arg_min(elapsed_s, seq) AS duration_s,
    arg_max(if(outcome <> 'completed', outcome, 'open'), seq) AS ending
FROM numbered GROUP BY ALL
"""

EVENT_COMMENTARY = f"""{_WITH_STATES}
SELECT match_id, seq, CASE
    WHEN action_type = 'carry' THEN side || ' carries ball'
    WHEN outcome = 'completed' AND goals >= target THEN side || ' keeps ball; target score reached'
    WHEN outcome = 'completed' THEN printf('%s random pass %d/%d', side, progress, due)
    WHEN outcome = 'intercepted' THEN printf('%s pass intercepted by %s #%s', side, other_side,
        coalesce(shirt_number::VARCHAR, '?'))
    WHEN outcome = 'blocked' THEN printf('%s wins ball from early %s shot', other_side, side)
    WHEN outcome = 'wide'
        THEN printf('%s shot goes wide before required passes (%d/%d)', side, progress, due)
    WHEN is_over AND NOT was_over THEN printf('FULL TIME - Red %d - %d Blue', score_a, score_b)
    WHEN outcome = 'goal' THEN side || ' goal after required passes' END AS commentary
FROM states LEFT JOIN roster ON roster.player_id = receiver_id
"""

KICK_COMMENTARY = f"""{_WITH_STATES}
SELECT match_id, seq,
    if(action_type = 'shot' AND goals_before < target AND streak_before >= due,
        'Shoot after user passes', 'Random ' || action_type) AS caption,
    side || CASE WHEN action_type = 'carry' THEN ' carries ball'
        WHEN outcome = 'completed' THEN ' random pass toward #' || shirt
        WHEN outcome = 'intercepted' THEN printf(' pass intercepted by %s #%s', other_side, shirt)
        WHEN outcome = 'blocked' THEN printf(' early shot is blocked by %s #%s', other_side, shirt)
        WHEN outcome = 'wide' THEN printf(' shoots early and sends it wide (%d/%d)', progress, due)
        WHEN outcome = 'goal' THEN ' shoots after required passes' END AS commentary
FROM (SELECT states.*, coalesce(shirt_number::VARCHAR, '?') AS shirt
    FROM states LEFT JOIN roster ON roster.player_id = receiver_id)
"""

GOAL_BANNERS = f"""{_WITH_STATES}
SELECT match_id, seq, {match_minute_sql()} AS match_minute, side || ' team scored' AS scorer_text,
    score_a || ' - ' || score_b AS score_text,
    if(is_over AND NOT was_over, 'Red ' || score_text || ' Blue', NULL) AS full_time_text
FROM states WHERE outcome = 'goal'
UNION ALL BY NAME
SELECT match_id, 1 AS match_minute, 'Red 0 - 0 Blue' AS full_time_text
FROM settings WHERE target_a <= 0 AND target_b <= 0
"""

WITH_TEAM_TOTALS = f"""{_WITH_STATES},
teams AS (
    SELECT match_id, team, count(*) FILTER (outcome = 'goal') AS goals,
        count(*) FILTER (outcome = 'completed') AS passes_completed,
        count(*) FILTER (outcome = 'completed' AND goals_before < target) AS passes,
        count(*) FILTER (action_type = 'shot') AS shots, count(*) FILTER (outcome = 'wide') AS wide,
        count(*) FILTER (outcome IN ('intercepted', 'blocked')) AS turnovers,
        coalesce(arg_max(progress, seq), 0) AS progress
    FROM (SELECT match_id, unnest(['A', 'B']) AS team FROM settings)
    LEFT JOIN states USING (match_id, team) GROUP BY match_id, team),
last_events AS (
    SELECT * FROM played QUALIFY seq = max(seq) OVER (PARTITION BY match_id)),
summaries AS (
    SELECT match_id, a.goals AS score_a, b.goals AS score_b, target_a, target_b,
        a.progress AS progress_a, b.progress AS progress_b, a.shots AS shots_a, b.shots AS shots_b,
        {match_minute_sql("coalesce(elapsed_s, 0)")} AS match_minute,
        CASE WHEN action_type = 'carry' THEN player_id
            WHEN outcome IN ('completed', 'intercepted', 'blocked') THEN receiver_id
        END AS owner_id,
        a.goals >= target_a AND b.goals >= target_b AS finished
    FROM settings JOIN (FROM teams WHERE team = 'A') a USING (match_id)
        JOIN (FROM teams WHERE team = 'B') b USING (match_id)
        LEFT JOIN last_events USING (match_id))"""

TEAM_STATS = f"""{WITH_TEAM_TOTALS}
SELECT match_id, team, if(team = 'A', 'Red', 'Blue') AS team_name, goals, passes_completed, passes,
    shots, wide, turnovers
FROM teams
"""

MATCH_SUMMARIES = f"{WITH_TEAM_TOTALS} SELECT * FROM summaries"

SCOREBOARDS = f"""{WITH_TEAM_TOTALS},
last_frames AS (
    SELECT * FROM owned QUALIFY frame_id = max(frame_id) OVER (PARTITION BY match_id)),
last_shown AS (
    SELECT * FROM shown WHERE pass_success_probability + goal_probability + fatigue_risk IS NOT NULL
    QUALIFY frame_id = max(frame_id) OVER (PARTITION BY match_id))
SELECT match_id, printf('Red %d - %d Blue', score_a, score_b) AS score_text,
    printf('Target %d-%d', s.target_a, s.target_b) AS target_text,
    'Minute ' || match_minute AS minute_text,
    if(f.owner_id IS NULL, 'Loose ball', printf('%s #%s %s', if(f.team = 'A', 'Red', 'Blue'),
        coalesce(shirt_number::VARCHAR, '?'), coalesce(role_name, '?'))) AS owner_text,
    printf('Passes R %d/%d B %d/%d', progress_a, due_a, progress_b, due_b) AS passes_text,
    printf('Shots R%d B%d', shots_a, shots_b) AS shots_text,
    printf('AI P %.0f%% G %.0f%% F %.0f%%', coalesce(pass_success_probability, 0) * 100,
        coalesce(goal_probability, 0) * 100, coalesce(fatigue_risk, 0) * 100) AS prediction_text
FROM summaries JOIN settings s USING (match_id) SEMI JOIN played USING (match_id)
    LEFT JOIN last_frames f USING (match_id) LEFT JOIN last_shown USING (match_id)
    LEFT JOIN roster ON roster.player_id = f.owner_id
"""

MATCH_REPLAYS = f"""{WITH_ALL_ROWS},
scored AS (
    SELECT *, count(*) FILTER (outcome = 'goal' AND team = 'A') OVER so_far AS goals_a,
        count(*) FILTER (outcome = 'goal' AND team = 'B') OVER so_far AS goals_b,
        count(*) FILTER (action_type = 'shot' AND team = 'A') OVER so_far AS tries_a,
        count(*) FILTER (action_type = 'shot' AND team = 'B') OVER so_far AS tries_b,
        last_value(if(outcome = 'goal', ts, NULL) IGNORE NULLS) OVER so_far AS goal_ts
    FROM played WINDOW so_far AS (PARTITION BY match_id ORDER BY seq)),
boards AS (
    SELECT match_id, seq AS last_seq, goals_a, goals_b, tries_a, tries_b, goal_ts,
        count(*) FILTER (outcome = 'completed' AND team = 'A')
            OVER (PARTITION BY match_id, goals_a ORDER BY seq) AS streak_a,
        count(*) FILTER (outcome = 'completed' AND team = 'B')
            OVER (PARTITION BY match_id, goals_b ORDER BY seq) AS streak_b
    FROM scored),
frames AS (
    SELECT *, (SELECT max(seq) FROM played e
        WHERE e.match_id = f.match_id AND e.frame_id < f.frame_id) AS last_seq
    FROM owned f)
SELECT match_id, frame_id, {match_minute_sql()} AS match_minute, owner_id, last_seq,
    coalesce(goals_a, 0) AS score_a, coalesce(goals_b, 0) AS score_b,
    coalesce(tries_a, 0) AS shots_a, coalesce(tries_b, 0) AS shots_b,
    if(score_a < coalesce(red_target_score, 2), coalesce(streak_a, 0), 0) AS progress_a,
    if(score_b < coalesce(blue_target_score, 1), coalesce(streak_b, 0), 0) AS progress_b,
    score_a >= coalesce(red_target_score, 2) AND score_b >= coalesce(blue_target_score, 1)
        AS finished,
    coalesce(ts < goal_ts + INTERVAL 1400 MILLISECOND, false) AS goal_flash
FROM frames LEFT JOIN boards USING (match_id, last_seq) LEFT JOIN match_rules USING (match_id)
"""

RECONCILED_FEEDS = f"""{WITH_ALL_ROWS},
transfers AS (
    SELECT match_id, lag(frame_id) OVER play AS from_frame_id, frame_id AS to_frame_id,
        lag(owner_id) OVER play AS from_id, owner_id AS to_id
    FROM owned WHERE owner_id IS NOT NULL WINDOW play AS (PARTITION BY match_id ORDER BY frame_id)
    QUALIFY from_id <> to_id AND ts - lag(ts) OVER play <= INTERVAL 2 SECOND),
kicks AS (SELECT * FROM played WHERE action_type IN ('pass', 'shot')),
paired AS (
    SELECT t.match_id, seq, from_frame_id, to_frame_id, from_id, to_id,
        CASE WHEN seq IS NULL THEN 'no_event' WHEN player_id <> from_id THEN 'other_actor'
            WHEN receiver_id <> to_id THEN 'other_receiver' ELSE 'agreed' END AS status
    FROM transfers t LEFT JOIN kicks k
        ON k.match_id = t.match_id AND frame_id >= from_frame_id AND frame_id < to_frame_id
    QUALIFY row_number() OVER (PARTITION BY t.match_id, from_frame_id ORDER BY seq) = 1)
SELECT * FROM paired
UNION ALL BY NAME
SELECT match_id, seq, 'no_transfer' AS status
FROM kicks SEMI JOIN owned USING (match_id, frame_id) ANTI JOIN paired USING (match_id, seq)
"""
