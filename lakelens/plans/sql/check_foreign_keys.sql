-- Referencing values with no referenced row, with the rows holding them.
SELECT 'entitlements' AS child_table, 'client_id' AS child_column, client_id AS value, count(*) AS rows
FROM entitlements WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM api_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL SELECT 'entitlements', 'agent_id', agent_id, count(*)
FROM entitlements WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agents WHERE id IS NOT NULL) GROUP BY agent_id
UNION ALL SELECT 'sessions', 'user_id', user_id, count(*)
FROM sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM registry_users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'messages', 'session_id', session_id, count(*)
FROM messages WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL) GROUP BY session_id
UNION ALL SELECT 'captures', 'session_id', session_id, count(*)
FROM captures WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL) GROUP BY session_id
UNION ALL SELECT 'job_postings', 'employer_id', employer_id::VARCHAR, count(*)
FROM job_postings WHERE employer_id IS NOT NULL AND employer_id NOT IN (SELECT employer_id FROM raw_employers WHERE employer_id IS NOT NULL) GROUP BY employer_id
