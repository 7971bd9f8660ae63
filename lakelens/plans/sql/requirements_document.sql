-- Per session: latest single-valued sections, list sections in seq order, completion percentage.
WITH caps AS (SELECT DISTINCT ON (session_id, seq) session_id, seq, section, fields FROM captures),
latest AS (
    SELECT DISTINCT ON (session_id, section) session_id, section, fields FROM caps
    WHERE section IN ('business_opportunity', 'nfrs', 'reusability_requirements')
    ORDER BY session_id, section, seq DESC
)
SELECT c.session_id,
       (SELECT fields FROM latest l WHERE l.session_id = c.session_id AND l.section = 'business_opportunity') AS business_opportunity,
       coalesce(list(fields ORDER BY seq) FILTER (WHERE section = 'data_sources'), []) AS data_sources,
       coalesce(list(fields ORDER BY seq) FILTER (WHERE section = 'data_targets'), []) AS data_targets,
       (SELECT fields FROM latest l WHERE l.session_id = c.session_id AND l.section = 'nfrs') AS nfrs,
       coalesce(list(fields ORDER BY seq) FILTER (WHERE section = 'consumption_patterns'), []) AS consumption_patterns,
       (SELECT fields FROM latest l WHERE l.session_id = c.session_id AND l.section = 'reusability_requirements') AS reusability_requirements,
       coalesce(list(fields ORDER BY seq) FILTER (WHERE section = 'business_rules'), []) AS business_rules,
       count(DISTINCT section) FILTER (WHERE section IN ('business_opportunity', 'data_sources', 'data_targets', 'nfrs',
           'consumption_patterns', 'reusability_requirements', 'business_rules')) * 100.0 / 7 AS completion_percentage
FROM caps c GROUP BY c.session_id
