-- Per session: project line, names and types per list section, coverage of the latest NFR capture.
WITH caps AS (SELECT DISTINCT ON (session_id, seq) session_id, seq, section, fields FROM captures),
bo AS (SELECT DISTINCT ON (session_id) session_id, fields FROM caps WHERE section = 'business_opportunity' ORDER BY session_id, seq DESC),
nfr AS (SELECT DISTINCT ON (session_id) session_id, fields FROM caps WHERE section = 'nfrs' ORDER BY session_id, seq DESC),
lists AS (
    SELECT session_id,
        coalesce(list(CASE WHEN map_contains(fields, 'source_name') THEN fields['source_name'] ELSE 'Unnamed' END ORDER BY seq) FILTER (WHERE section = 'data_sources'), []) AS source_names,
        coalesce(list_sort(list(DISTINCT CASE WHEN map_contains(fields, 'source_type') THEN fields['source_type'] ELSE 'Unknown' END) FILTER (WHERE section = 'data_sources')), []) AS source_types,
        coalesce(list(CASE WHEN map_contains(fields, 'target_name') THEN fields['target_name'] ELSE 'Unnamed' END ORDER BY seq) FILTER (WHERE section = 'data_targets'), []) AS target_names,
        coalesce(list_sort(list(DISTINCT CASE WHEN map_contains(fields, 'target_type') THEN fields['target_type'] ELSE 'Unknown' END) FILTER (WHERE section = 'data_targets')), []) AS target_types,
        coalesce(list(CASE WHEN map_contains(fields, 'consumer_name') THEN fields['consumer_name'] ELSE 'Unnamed' END ORDER BY seq) FILTER (WHERE section = 'consumption_patterns'), []) AS consumer_names,
        coalesce(list_sort(list(DISTINCT CASE WHEN map_contains(fields, 'access_type') THEN fields['access_type'] ELSE 'Unknown' END) FILTER (WHERE section = 'consumption_patterns')), []) AS access_types,
        coalesce(list(CASE WHEN map_contains(fields, 'rule_name') THEN fields['rule_name'] ELSE 'Unnamed' END ORDER BY seq) FILTER (WHERE section = 'business_rules'), []) AS rule_names,
        coalesce(list_sort(list(DISTINCT CASE WHEN map_contains(fields, 'rule_type') THEN fields['rule_type'] ELSE 'Unknown' END) FILTER (WHERE section = 'business_rules')), []) AS rule_types,
        coalesce(list_sort(list(DISTINCT CASE WHEN map_contains(fields, 'priority') THEN fields['priority'] ELSE 'Unknown' END) FILTER (WHERE section = 'business_rules')), []) AS priorities
    FROM caps GROUP BY session_id
)
SELECT l.session_id,
       CASE WHEN bo.session_id IS NOT NULL THEN 'Project: ' || left(coalesce(bo.fields['description'], 'N/A'), 100) || '...' END AS project_summary,
       list_filter(source_names, lambda x: true) AS source_names, list_filter(source_types, lambda x: x IS NOT NULL) AS source_types,
       target_names, list_filter(target_types, lambda x: x IS NOT NULL) AS target_types,
       consumer_names, list_filter(access_types, lambda x: x IS NOT NULL) AS access_types,
       rule_names, list_filter(rule_types, lambda x: x IS NOT NULL) AS rule_types,
       list_filter(priorities, lambda x: x IS NOT NULL) AS priorities,
       CASE WHEN nfr.session_id IS NOT NULL THEN coalesce(nfr.fields['performance_requirements'] <> '', false) END AS has_performance,
       CASE WHEN nfr.session_id IS NOT NULL THEN coalesce(nfr.fields['security_requirements'] <> '', false) END AS has_security,
       CASE WHEN nfr.session_id IS NOT NULL THEN coalesce(nfr.fields['compliance_requirements'] <> '', false) END AS has_compliance
FROM lists l LEFT JOIN bo USING (session_id) LEFT JOIN nfr USING (session_id)
