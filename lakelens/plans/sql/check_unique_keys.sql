-- Key values held by two or more rows, for every declared unique key.
SELECT 'agents' AS table_name, 'id' AS key_columns, id AS key_value, count(*) AS row_count
FROM agents WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'api_clients', 'client_id', client_id, count(*) FROM api_clients WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1
UNION ALL SELECT 'registry_users', 'user_id', user_id, count(*) FROM registry_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'registry_users', 'username', username, count(*) FROM registry_users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'entitlements', 'id', id::VARCHAR, count(*) FROM entitlements WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'entitlements', 'client_id,agent_id', client_id || '|' || agent_id, count(*) FROM entitlements
    WHERE client_id IS NOT NULL AND agent_id IS NOT NULL GROUP BY client_id, agent_id HAVING count(*) > 1
UNION ALL SELECT 'candidates', 'candidate_id', candidate_id::VARCHAR, count(*) FROM candidates WHERE candidate_id IS NOT NULL GROUP BY candidate_id HAVING count(*) > 1
UNION ALL SELECT 'job_postings', 'job_id', job_id::VARCHAR, count(*) FROM job_postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
UNION ALL SELECT 'messages', 'message_id', message_id, count(*) FROM messages WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
UNION ALL SELECT 'captures', 'seq', seq::VARCHAR, count(*) FROM captures WHERE seq IS NOT NULL GROUP BY seq HAVING count(*) > 1
