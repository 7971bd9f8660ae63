-- Per session in captures: whether each required section was captured at least once.
SELECT session_id,
       bool_or(section = 'business_opportunity') AS business_opportunity,
       bool_or(section = 'data_sources') AS data_sources,
       bool_or(section = 'data_targets') AS data_targets,
       bool_or(section = 'nfrs') AS nfrs,
       bool_or(section = 'consumption_patterns') AS consumption_patterns,
       bool_or(section = 'reusability_requirements') AS reusability_requirements,
       bool_or(section = 'business_rules') AS business_rules
FROM captures GROUP BY session_id
