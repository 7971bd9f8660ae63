-- Entries visible to the busiest client whose name, description, tags or provider contains 'data'
-- (ASCII letters folded, other characters exact).
WITH client AS (
    SELECT client_id FROM entitlements WHERE client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
),
visible AS (
    SELECT * FROM agents a
    WHERE a.is_public OR EXISTS (
        SELECT 1 FROM entitlements e, client c WHERE e.client_id = c.client_id AND e.agent_id = a.id)
)
SELECT id, name FROM visible
WHERE translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%data%'
   OR translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%data%'
   OR translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%data%'
   OR translate(provider_organization, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%data%'
