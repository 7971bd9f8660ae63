-- Per agent: distinct agent responses, those with a readable processing time, its mean and maximum
-- in seconds, and responses slower than 5 seconds.
WITH r AS (
    SELECT DISTINCT * FROM messages WHERE message_type = 'agent_response'
),
t AS (
    SELECT agent_id,
           nullif(regexp_extract(metadata['processing_time'], '^\s*([0-9]+(?:\.[0-9]+)?)\s*s?\s*$', 1), '')::DOUBLE AS seconds
    FROM r
)
SELECT agent_id, count(*) AS responses, count(seconds) AS timed_responses, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (WHERE seconds > 5.0) AS slow_responses
FROM t GROUP BY agent_id
