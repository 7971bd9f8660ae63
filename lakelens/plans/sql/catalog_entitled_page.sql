-- First page (100) of the entries visible to the client holding the most grants: public or granted, each once.
WITH client AS (
    SELECT client_id FROM entitlements WHERE client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
),
visible AS (
    SELECT * FROM agents a
    WHERE a.is_public OR EXISTS (
        SELECT 1 FROM entitlements e, client c WHERE e.client_id = c.client_id AND e.agent_id = a.id)
),
ranked AS (SELECT *, row_number() OVER (ORDER BY added_at DESC NULLS LAST, id) AS position FROM visible)
SELECT position::INTEGER AS position, id, name, description, agent_card_url,
       CASE WHEN tags IS NULL OR tags = '' THEN []::VARCHAR[] ELSE string_split(tags, ',') END AS tags,
       provider_organization, added_at, is_public, (SELECT count(DISTINCT id) FROM visible) AS total_count
FROM ranked WHERE position <= 100
