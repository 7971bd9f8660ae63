-- Rows of each registry, session and recruiting table, repeats counted.
SELECT 'agents' AS table_name, count(*) AS row_count FROM agents
UNION ALL SELECT 'api_clients', count(*) FROM api_clients
UNION ALL SELECT 'registry_users', count(*) FROM registry_users
UNION ALL SELECT 'entitlements', count(*) FROM entitlements
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'messages', count(*) FROM messages
UNION ALL SELECT 'captures', count(*) FROM captures
UNION ALL SELECT 'candidates', count(*) FROM candidates
UNION ALL SELECT 'job_postings', count(*) FROM job_postings
UNION ALL SELECT 'raw_employers', count(*) FROM raw_employers
UNION ALL SELECT 'upload_lines', count(*) FROM upload_lines
