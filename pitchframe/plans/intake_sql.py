"""DuckDB reference queries for the jobs in ``intake``."""

_WITH_CHOICES = r"""
WITH stripped AS (
    SELECT *, regexp_replace(coalesce(typed_text, ''),
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM (SELECT DISTINCT * FROM setup_answers)),
judged AS (
    SELECT *, if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS INT), NULL) AS chosen,
        text = '' OR coalesce(chosen >= if(prompt LIKE '%target_score', 0, 1), false) AS acceptable
    FROM stripped),
heard AS (
    SELECT * FROM judged QUALIFY count(*) FILTER (acceptable) OVER (
        PARTITION BY match_id, prompt ORDER BY typed_at, answer_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
choices AS (
    SELECT match_id, max(chosen) FILTER (acceptable AND prompt = 'red_target_score') AS red_target,
        max(chosen) FILTER (acceptable AND prompt = 'blue_target_score') AS blue_target,
        max(chosen) FILTER (acceptable AND prompt = 'red_passes_per_goal') AS red_passes,
        max(chosen) FILTER (acceptable AND prompt = 'blue_passes_per_goal') AS blue_passes,
        count(*) FILTER (NOT acceptable) AS refused_answers
    FROM heard GROUP BY match_id)"""

RULES_FROM_ANSWERS = f"""{_WITH_CHOICES}
SELECT match_id, coalesce(red_target, 2) AS red_target_score,
    coalesce(blue_target, 1) AS blue_target_score, coalesce(red_passes, 4) AS red_passes_per_goal,
    coalesce(blue_passes, 4) AS blue_passes_per_goal, refused_answers
FROM choices
"""

MERGED_RULES = f"""{_WITH_CHOICES},
compared AS (
    SELECT match_id, match_seconds, match_rules.match_id IS NULL AS is_new,
        [coalesce(red_target_score, 2), coalesce(blue_target_score, 1),
            coalesce(red_passes_per_goal, 4), coalesce(blue_passes_per_goal, 4)] AS earlier,
        [coalesce(red_target, earlier[1]), coalesce(blue_target, earlier[2]),
            coalesce(red_passes, earlier[3]), coalesce(blue_passes, earlier[4])] AS merged
    FROM match_rules FULL JOIN choices USING (match_id))
SELECT match_id, merged[1] AS red_target_score, merged[2] AS blue_target_score,
    merged[3] AS red_passes_per_goal, merged[4] AS blue_passes_per_goal,
    greatest(15, coalesce(match_seconds, 120)) AS match_seconds,
    CASE WHEN is_new THEN 'inserted' WHEN merged = earlier THEN 'kept' ELSE 'updated' END
        AS change_kind
FROM compared
"""

TRACKING_QUALITY = """
WITH judged AS (
    SELECT *, CASE WHEN x + y IS NULL THEN 'no_position'
        WHEN x NOT BETWEEN 55 AND 1045 OR y NOT BETWEEN 70 AND 630 THEN 'off_pitch'
        WHEN stamina NOT BETWEEN 0 AND 100 THEN 'bad_stamina' ELSE 'stored' END AS fate
    FROM (SELECT * EXCLUDE (received_at), min(received_at) AS arrived, count(*) AS copies
        FROM tracking GROUP BY ALL))
SELECT match_id, sum(copies)::BIGINT AS delivered_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (fate = 'no_position') AS no_position_rows,
    count(*) FILTER (fate = 'off_pitch') AS off_pitch_rows,
    count(*) FILTER (fate = 'bad_stamina') AS bad_stamina_rows,
    count(*) FILTER (fate = 'stored') AS stored_rows,
    count(DISTINCT frame_id) FILTER (fate = 'stored') AS stored_frames,
    count(*) FILTER (fate = 'stored' AND arrived > ts + INTERVAL 10 MINUTE) AS late_rows
FROM judged GROUP BY match_id
"""

EVENT_VALIDATION_RESULTS = """
SELECT match_id, seq, timezone('UTC', ts)::DATE AS event_day,
    CASE WHEN a.team IS DISTINCT FROM e.team THEN 'unknown_actor'
        WHEN action_type IN ('pass', 'shot') AND outcome IS NULL THEN 'no_outcome'
        WHEN outcome = 'completed' AND (r.team IS DISTINCT FROM e.team OR receiver_id = e.player_id)
            THEN 'bad_receiver'
        WHEN outcome IN ('intercepted', 'blocked') AND (r.team IS NULL OR r.team = e.team)
            THEN 'bad_receiver'
        WHEN outcome IN ('goal', 'wide') AND end_y IS NULL THEN 'no_end_y'
        ELSE 'ok' END AS status,
    count(*) AS deliveries
FROM match_events e LEFT JOIN roster a ON a.player_id = e.player_id
    LEFT JOIN roster r ON r.player_id = e.receiver_id
GROUP BY ALL
"""
