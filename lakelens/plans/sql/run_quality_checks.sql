-- One line per declared check with the rows violating it.
WITH u AS (
    SELECT 'unique' AS check_type, 'agents' AS table_name, 'id' AS columns,
           coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM agents WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS violations
    UNION ALL SELECT 'unique', 'api_clients', 'client_id', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM api_clients WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'registry_users', 'user_id', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM registry_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'registry_users', 'username', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM registry_users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'entitlements', 'id', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM entitlements WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'entitlements', 'client_id,agent_id', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM entitlements WHERE client_id IS NOT NULL AND agent_id IS NOT NULL GROUP BY client_id, agent_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'candidates', 'candidate_id', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM candidates WHERE candidate_id IS NOT NULL GROUP BY candidate_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'job_postings', 'job_id', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM job_postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'messages', 'message_id', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM messages WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'unique', 'captures', 'seq', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM captures WHERE seq IS NOT NULL GROUP BY seq HAVING count(*) > 1)), 0)
),
nn AS (
    SELECT 'not_null' AS check_type, 'agents' AS table_name, 'id' AS columns, count(*) FILTER (WHERE id IS NULL) AS violations FROM agents
    UNION ALL SELECT 'not_null', 'agents', 'name', count(*) FILTER (WHERE name IS NULL) FROM agents
    UNION ALL SELECT 'not_null', 'agents', 'agent_card_url', count(*) FILTER (WHERE agent_card_url IS NULL) FROM agents
    UNION ALL SELECT 'not_null', 'api_clients', 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM api_clients
    UNION ALL SELECT 'not_null', 'api_clients', 'name', count(*) FILTER (WHERE name IS NULL) FROM api_clients
    UNION ALL SELECT 'not_null', 'registry_users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM registry_users
    UNION ALL SELECT 'not_null', 'registry_users', 'username', count(*) FILTER (WHERE username IS NULL) FROM registry_users
    UNION ALL SELECT 'not_null', 'entitlements', 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM entitlements
    UNION ALL SELECT 'not_null', 'entitlements', 'agent_id', count(*) FILTER (WHERE agent_id IS NULL) FROM entitlements
),
fk AS (
    SELECT 'foreign_key' AS check_type, 'entitlements' AS table_name, 'client_id' AS columns,
           count(*) FILTER (WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM api_clients WHERE client_id IS NOT NULL)) AS violations FROM entitlements
    UNION ALL SELECT 'foreign_key', 'entitlements', 'agent_id', count(*) FILTER (WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agents WHERE id IS NOT NULL)) FROM entitlements
    UNION ALL SELECT 'foreign_key', 'sessions', 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM registry_users WHERE user_id IS NOT NULL)) FROM sessions
    UNION ALL SELECT 'foreign_key', 'messages', 'session_id', count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)) FROM messages
    UNION ALL SELECT 'foreign_key', 'captures', 'session_id', count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)) FROM captures
    UNION ALL SELECT 'foreign_key', 'job_postings', 'employer_id', count(*) FILTER (WHERE employer_id IS NOT NULL AND employer_id NOT IN (SELECT employer_id FROM raw_employers WHERE employer_id IS NOT NULL)) FROM job_postings
),
av AS (
    SELECT 'accepted_values' AS check_type, 'registry_users' AS table_name, 'role' AS columns,
           count(*) FILTER (WHERE role NOT IN ('Administrator', 'Catalog Manager', 'User', 'Viewer')) AS violations FROM registry_users
    UNION ALL SELECT 'accepted_values', 'messages', 'message_type', count(*) FILTER (WHERE message_type NOT IN
        ('user_input', 'agent_response', 'system_message', 'tool_execution', 'status_update')) FROM messages
    UNION ALL SELECT 'accepted_values', 'captures', 'section', count(*) FILTER (WHERE section NOT IN ('business_opportunity',
        'data_sources', 'data_targets', 'nfrs', 'consumption_patterns', 'reusability_requirements', 'business_rules',
        'conversation_context', 'cross_validations')) FROM captures
)
SELECT check_type, table_name, columns, violations::BIGINT AS violations, violations = 0 AS passed
FROM (SELECT * FROM u UNION ALL SELECT * FROM nn UNION ALL SELECT * FROM fk UNION ALL SELECT * FROM av)
