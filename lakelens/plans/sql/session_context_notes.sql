-- Conversation notes with message, type and the number of notes of the session so far.
WITH notes AS (
    SELECT DISTINCT ON (session_id, seq) session_id, seq, fields FROM captures WHERE section = 'conversation_context'
)
SELECT session_id, seq, fields['message'] AS message, fields['context_type'] AS context_type,
       count(*) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_notes
FROM notes
