-- First page (100) of public entries, newest first (nulls last), then id; total public entries on every row.
WITH public AS (SELECT * FROM agents WHERE is_public),
ranked AS (SELECT *, row_number() OVER (ORDER BY added_at DESC NULLS LAST, id) AS position FROM public)
SELECT position::INTEGER AS position, id, name, description, agent_card_url,
       CASE WHEN tags IS NULL OR tags = '' THEN []::VARCHAR[] ELSE string_split(tags, ',') END AS tags,
       provider_organization, added_at, is_public, (SELECT count(*) FROM public) AS total_count
FROM ranked WHERE position <= 100
