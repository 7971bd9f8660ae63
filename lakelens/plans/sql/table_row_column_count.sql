-- Rows and top-level columns of the registry and session tables.
SELECT 'agents' AS table_name, count(*) AS row_count, 10 AS column_count FROM agents
UNION ALL SELECT 'api_clients', count(*), 5 FROM api_clients
UNION ALL SELECT 'registry_users', count(*), 5 FROM registry_users
UNION ALL SELECT 'entitlements', count(*), 5 FROM entitlements
UNION ALL SELECT 'sessions', count(*), 4 FROM sessions
UNION ALL SELECT 'messages', count(*), 7 FROM messages
UNION ALL SELECT 'captures', count(*), 5 FROM captures
