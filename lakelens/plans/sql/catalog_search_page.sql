-- First page of entries visible to the busiest client matching text 'data', tag 'etl' and provider 'labs'.
WITH client AS (
    SELECT client_id FROM entitlements WHERE client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
),
visible AS (
    SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS n_,
           translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS d_,
           translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t_,
           translate(provider_organization, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS p_
    FROM agents a
    WHERE a.is_public OR EXISTS (
        SELECT 1 FROM entitlements e, client c WHERE e.client_id = c.client_id AND e.agent_id = a.id)
),
matches AS (
    SELECT * FROM visible
    WHERE coalesce(n_ LIKE '%data%' OR d_ LIKE '%data%' OR t_ LIKE '%data%' OR p_ LIKE '%data%', false)
      AND coalesce(t_ LIKE '%etl%', false)
      AND coalesce(p_ LIKE '%labs%', false)
),
ranked AS (SELECT *, row_number() OVER (ORDER BY added_at DESC NULLS LAST, id) AS position FROM matches)
SELECT position::INTEGER AS position, id, name, description, agent_card_url,
       CASE WHEN tags IS NULL OR tags = '' THEN []::VARCHAR[] ELSE string_split(tags, ',') END AS tags,
       provider_organization, added_at, is_public, (SELECT count(DISTINCT id) FROM matches) AS total_count
FROM ranked WHERE position <= 100
