-- Per session: captures of each list section (copies with the same seq count once).
WITH caps AS (SELECT DISTINCT session_id, seq, section FROM captures)
SELECT session_id,
       count(*) FILTER (WHERE section = 'data_sources') AS data_sources,
       count(*) FILTER (WHERE section = 'data_targets') AS data_targets,
       count(*) FILTER (WHERE section = 'consumption_patterns') AS consumption_patterns,
       count(*) FILTER (WHERE section = 'business_rules') AS business_rules
FROM caps GROUP BY session_id
