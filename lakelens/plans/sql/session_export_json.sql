-- Per session in sessions or messages: user, creation time, status, completion and message count.
WITH msgs AS (SELECT DISTINCT * FROM messages),
moving AS (
    SELECT session_id, message_type, map_contains(coalesce(metadata, MAP {}), 'error_type') AS has_error,
           row_number() OVER (PARTITION BY session_id ORDER BY sent_at DESC, message_id DESC, content DESC NULLS LAST) AS r
    FROM msgs WHERE message_type IN ('user_input', 'agent_response', 'system_message')
),
last_ AS (
    SELECT session_id, CASE WHEN message_type = 'user_input' THEN 'processing'
                            WHEN message_type = 'agent_response' THEN 'waiting_for_input'
                            WHEN has_error THEN 'error' ELSE 'processing' END AS status
    FROM moving WHERE r = 1
),
counts AS (SELECT session_id, count(*) AS message_count FROM msgs GROUP BY session_id),
meta AS (SELECT session_id, first(user_id) AS user_id, max(created_at) AS created_at FROM sessions GROUP BY session_id),
ids AS (SELECT session_id FROM sessions UNION SELECT session_id FROM messages),
done AS (SELECT session_id, count(DISTINCT section) FILTER (WHERE section IN ('business_opportunity', 'data_sources',
             'data_targets', 'nfrs', 'consumption_patterns', 'reusability_requirements', 'business_rules')) AS n
         FROM captures GROUP BY session_id)
SELECT i.session_id, m.user_id, m.created_at, coalesce(l.status, 'idle') AS status,
       coalesce(d.n, 0) * 100.0 / 7 AS completion_percentage, coalesce(c.message_count, 0) AS message_count
FROM ids i LEFT JOIN meta m USING (session_id) LEFT JOIN last_ l USING (session_id)
LEFT JOIN counts c USING (session_id) LEFT JOIN done d USING (session_id)
