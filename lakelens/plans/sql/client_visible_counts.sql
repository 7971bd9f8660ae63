-- Per registered client: public entries, non-public entries granted to it, and their sum.
WITH pub AS (SELECT count(*) FILTER (WHERE is_public) AS public_count FROM agents),
granted AS (
    SELECT e.client_id, count(DISTINCT a.id) AS granted_only_count
    FROM entitlements e JOIN agents a ON a.id = e.agent_id
    WHERE NOT coalesce(a.is_public, false)
    GROUP BY e.client_id
)
SELECT c.client_id, public_count, coalesce(granted_only_count, 0) AS granted_only_count,
       public_count + coalesce(granted_only_count, 0) AS visible_count
FROM (SELECT DISTINCT client_id FROM api_clients WHERE client_id IS NOT NULL) c
CROSS JOIN pub
LEFT JOIN granted g ON g.client_id = c.client_id
