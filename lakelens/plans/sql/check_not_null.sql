-- Rows breaking each declared not-null rule of the registry tables.
WITH v AS (
    SELECT 'agents' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM agents
    UNION ALL SELECT 'agents', 'name', count(*) FILTER (WHERE name IS NULL) FROM agents
    UNION ALL SELECT 'agents', 'agent_card_url', count(*) FILTER (WHERE agent_card_url IS NULL) FROM agents
    UNION ALL SELECT 'api_clients', 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM api_clients
    UNION ALL SELECT 'api_clients', 'name', count(*) FILTER (WHERE name IS NULL) FROM api_clients
    UNION ALL SELECT 'registry_users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM registry_users
    UNION ALL SELECT 'registry_users', 'username', count(*) FILTER (WHERE username IS NULL) FROM registry_users
    UNION ALL SELECT 'entitlements', 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM entitlements
    UNION ALL SELECT 'entitlements', 'agent_id', count(*) FILTER (WHERE agent_id IS NULL) FROM entitlements
)
SELECT table_name, column_name, violations, violations = 0 AS passed FROM v
