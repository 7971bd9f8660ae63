-- The first page of public entries as one envelope row, with the public total, offset 0 and limit 100.
WITH public AS (SELECT * FROM agents WHERE is_public),
ranked AS (SELECT *, row_number() OVER (ORDER BY added_at DESC NULLS LAST, id) AS position FROM public)
SELECT coalesce(list({'id': id, 'name': name, 'description': description, 'url': agent_card_url,
                      'tags': CASE WHEN tags IS NULL OR tags = '' THEN []::VARCHAR[] ELSE string_split(tags, ',') END,
                      'is_public': is_public, 'provider_organization': provider_organization, 'added_at': added_at}
                     ORDER BY position) FILTER (WHERE position <= 100), []) AS resources,
       (SELECT count(*) FROM public) AS total_count, 0 AS "offset", 100 AS "limit"
FROM ranked
