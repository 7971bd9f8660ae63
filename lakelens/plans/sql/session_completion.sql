-- Completion percentage (not rounded) and completed / remaining required sections in the fixed order.
WITH req AS (
    SELECT * FROM (VALUES (1, 'business_opportunity'), (2, 'data_sources'), (3, 'data_targets'), (4, 'nfrs'),
                          (5, 'consumption_patterns'), (6, 'reusability_requirements'), (7, 'business_rules')) r(pos, section)
),
sessions_ AS (SELECT DISTINCT session_id FROM captures),
done AS (SELECT DISTINCT session_id, section FROM captures),
grid AS (
    SELECT s.session_id, r.pos, r.section, d.section IS NOT NULL AS completed
    FROM sessions_ s CROSS JOIN req r LEFT JOIN done d ON d.session_id = s.session_id AND d.section = r.section
)
SELECT session_id,
       count(*) FILTER (WHERE completed) * 100.0 / 7 AS completion_percentage,
       coalesce(list(section ORDER BY pos) FILTER (WHERE completed), []) AS completed_sections,
       coalesce(list(section ORDER BY pos) FILTER (WHERE NOT completed), []) AS remaining_sections
FROM grid GROUP BY session_id
