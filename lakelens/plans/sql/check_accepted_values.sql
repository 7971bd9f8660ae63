-- Values outside the allowed sets of the enumerated columns (exact comparison, nulls pass).
SELECT 'registry_users' AS table_name, 'role' AS column_name, role AS value, count(*) AS rows
FROM registry_users WHERE role NOT IN ('Administrator', 'Catalog Manager', 'User', 'Viewer') GROUP BY role
UNION ALL SELECT 'messages', 'message_type', message_type, count(*) FROM messages
WHERE message_type NOT IN ('user_input', 'agent_response', 'system_message', 'tool_execution', 'status_update') GROUP BY message_type
UNION ALL SELECT 'captures', 'section', section, count(*) FROM captures
WHERE section NOT IN ('business_opportunity', 'data_sources', 'data_targets', 'nfrs', 'consumption_patterns',
                      'reusability_requirements', 'business_rules', 'conversation_context', 'cross_validations') GROUP BY section
