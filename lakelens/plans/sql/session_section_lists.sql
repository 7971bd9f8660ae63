-- Per session and list section: item count, fields maps in seq order, and each item's name field.
WITH caps AS (
    SELECT DISTINCT ON (session_id, seq) session_id, seq, section, fields FROM captures
    WHERE section IN ('data_sources', 'data_targets', 'consumption_patterns', 'business_rules')
),
named AS (
    SELECT *, CASE section WHEN 'data_sources' THEN 'source_name' WHEN 'data_targets' THEN 'target_name'
                           WHEN 'consumption_patterns' THEN 'consumer_name' ELSE 'rule_name' END AS key_
    FROM caps
)
SELECT session_id, section, count(*) AS item_count,
       list(fields ORDER BY seq) AS items,
       list(CASE WHEN map_contains(fields, key_) THEN fields[key_] ELSE 'Unnamed' END ORDER BY seq) AS names
FROM named GROUP BY session_id, section
