-- Final table of the live status job: session_status for every session found in messages,
-- without the completion percentage.
WITH status AS (
WITH msgs AS (SELECT DISTINCT * FROM messages),
moving AS (
    SELECT session_id, message_type, map_contains(coalesce(metadata, MAP {}), 'error_type') AS has_error,
           row_number() OVER (PARTITION BY session_id
                              ORDER BY sent_at DESC, message_id DESC, content DESC NULLS LAST) AS r
    FROM msgs WHERE message_type IN ('user_input', 'agent_response', 'system_message')
),
last_ AS (
    SELECT session_id,
           CASE WHEN message_type = 'user_input' THEN 'processing'
                WHEN message_type = 'agent_response' THEN 'waiting_for_input'
                WHEN has_error THEN 'error' ELSE 'processing' END AS status
    FROM moving WHERE r = 1
),
counts AS (
    SELECT session_id, count(*) AS message_count,
           max(sent_at) FILTER (WHERE message_type = 'user_input'
               OR (message_type = 'system_message' AND NOT map_contains(coalesce(metadata, MAP {}), 'error_type'))) AS last_input_at
    FROM msgs GROUP BY session_id
),
starts AS (SELECT session_id, max(created_at) AS created_at FROM sessions GROUP BY session_id),
ids AS (SELECT session_id FROM sessions UNION SELECT session_id FROM messages),
done AS (SELECT session_id, count(DISTINCT section) FILTER (WHERE section IN ('business_opportunity', 'data_sources',
             'data_targets', 'nfrs', 'consumption_patterns', 'reusability_requirements', 'business_rules')) AS n
         FROM captures GROUP BY session_id)
SELECT i.session_id, coalesce(l.status, 'idle') AS status, coalesce(c.message_count, 0) AS message_count,
       CASE WHEN s.created_at IS NULL THEN c.last_input_at WHEN c.last_input_at IS NULL THEN s.created_at
            ELSE greatest(s.created_at, c.last_input_at) END AS last_activity,
       coalesce(d.n, 0) * 100.0 / 7 AS completion_percentage
FROM ids i LEFT JOIN last_ l USING (session_id) LEFT JOIN counts c USING (session_id)
LEFT JOIN starts s USING (session_id) LEFT JOIN done d USING (session_id)
)
SELECT session_id, status, message_count, last_activity FROM status
WHERE session_id IN (SELECT session_id FROM messages)
