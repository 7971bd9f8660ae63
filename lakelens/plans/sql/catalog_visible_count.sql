-- Distinct entries visible to the client holding the most grants.
WITH client AS (
    SELECT client_id FROM entitlements WHERE client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
)
SELECT c.client_id, (
    SELECT count(DISTINCT a.id) FROM agents a
    WHERE a.is_public OR EXISTS (SELECT 1 FROM entitlements e WHERE e.client_id = c.client_id AND e.agent_id = a.id)
) AS total_count
FROM client c
