-- Per session: distinct messages in order of sent_at, message_id, content.
WITH msgs AS (SELECT DISTINCT * FROM messages)
SELECT session_id, count(*) AS message_count,
       list({'sent_at': sent_at, 'message_type': message_type, 'content': content, 'metadata': metadata}
            ORDER BY sent_at, message_id, content NULLS FIRST, message_type) AS history
FROM msgs GROUP BY session_id
