-- Per schema: tables, rows, and bytes of all non-null values (8 per bigint/double/timestamp, 1 per boolean,
-- UTF-8 length of text, key and value lengths of map entries).
WITH t AS (
    SELECT 'registry' AS schema_name, count(*) AS rows, sum(
        strlen(coalesce(id, '')) + strlen(coalesce(name, '')) + strlen(coalesce(description, ''))
        + strlen(coalesce(agent_card_url, '')) + strlen(coalesce(tags, '')) + CASE WHEN is_public IS NULL THEN 0 ELSE 1 END
        + strlen(coalesce(provider_organization, '')) + CASE WHEN added_at IS NULL THEN 0 ELSE 8 END
        + strlen(coalesce(added_by, '')) + strlen(coalesce(agent_card_content, ''))) AS bytes FROM agents
    UNION ALL SELECT 'registry', count(*), sum(strlen(coalesce(client_id, '')) + strlen(coalesce(name, ''))
        + strlen(coalesce(description, '')) + CASE WHEN created_at IS NULL THEN 0 ELSE 8 END + strlen(coalesce(created_by, ''))) FROM api_clients
    UNION ALL SELECT 'registry', count(*), sum(strlen(coalesce(user_id, '')) + strlen(coalesce(username, ''))
        + strlen(coalesce(email, '')) + strlen(coalesce(role, '')) + CASE WHEN created_at IS NULL THEN 0 ELSE 8 END) FROM registry_users
    UNION ALL SELECT 'registry', count(*), sum(CASE WHEN id IS NULL THEN 0 ELSE 8 END + strlen(coalesce(client_id, ''))
        + strlen(coalesce(agent_id, '')) + CASE WHEN granted_at IS NULL THEN 0 ELSE 8 END + strlen(coalesce(granted_by, ''))) FROM entitlements
    UNION ALL SELECT 'sessions', count(*), sum(strlen(coalesce(session_id, '')) + strlen(coalesce(user_id, ''))
        + strlen(coalesce(agent_id, '')) + CASE WHEN created_at IS NULL THEN 0 ELSE 8 END) FROM sessions
    UNION ALL SELECT 'sessions', count(*), sum(strlen(coalesce(message_id, '')) + strlen(coalesce(session_id, ''))
        + CASE WHEN sent_at IS NULL THEN 0 ELSE 8 END + strlen(coalesce(message_type, '')) + strlen(coalesce(content, ''))
        + coalesce(list_sum(list_transform(map_entries(metadata), lambda e: strlen(e.key) + strlen(coalesce(e.value, '')))), 0)
        + strlen(coalesce(agent_id, ''))) FROM messages
    UNION ALL SELECT 'sessions', count(*), sum(strlen(coalesce(session_id, '')) + CASE WHEN seq IS NULL THEN 0 ELSE 8 END
        + CASE WHEN captured_at IS NULL THEN 0 ELSE 8 END + strlen(coalesce(section, ''))
        + coalesce(list_sum(list_transform(map_entries(fields), lambda e: strlen(e.key) + strlen(coalesce(e.value, '')))), 0)) FROM captures
    UNION ALL SELECT 'recruiting', count(*), sum(CASE WHEN candidate_id IS NULL THEN 0 ELSE 8 END
        + strlen(coalesce(first_name, '')) + strlen(coalesce(last_name, '')) + strlen(coalesce(email, ''))
        + strlen(coalesce(phone, '')) + strlen(coalesce(date_of_birth, '')) + strlen(coalesce(city, ''))
        + strlen(coalesce(zip, '')) + CASE WHEN years_experience IS NULL THEN 0 ELSE 8 END + strlen(coalesce(skills, ''))
        + strlen(coalesce(resume_text, '')) + CASE WHEN created_at IS NULL THEN 0 ELSE 8 END) FROM candidates
    UNION ALL SELECT 'recruiting', count(*), sum(CASE WHEN job_id IS NULL THEN 0 ELSE 8 END
        + CASE WHEN employer_id IS NULL THEN 0 ELSE 8 END + strlen(coalesce(title, '')) + strlen(coalesce(city, ''))
        + CASE WHEN salary_min IS NULL THEN 0 ELSE 8 END + CASE WHEN salary_max IS NULL THEN 0 ELSE 8 END
        + strlen(coalesce(posted_date, '')) + strlen(coalesce(status, '')) + strlen(coalesce(description, ''))) FROM job_postings
    UNION ALL SELECT 'recruiting', count(*), sum(CASE WHEN employer_id IS NULL THEN 0 ELSE 8 END
        + strlen(coalesce(name, '')) + strlen(coalesce(city, '')) + strlen(coalesce(industry, ''))
        + strlen(coalesce(website, '')) + strlen(coalesce(phone, '')) + strlen(coalesce(employee_count, ''))
        + CASE WHEN loaded_at IS NULL THEN 0 ELSE 8 END) FROM raw_employers
    UNION ALL SELECT 'recruiting', count(*), sum(strlen(coalesce(file_name, '')) + CASE WHEN line_no IS NULL THEN 0 ELSE 8 END
        + strlen(coalesce(line, ''))) FROM upload_lines
)
SELECT schema_name, count(*)::INTEGER AS table_count, sum(rows)::BIGINT AS total_rows, sum(coalesce(bytes, 0))::BIGINT AS total_bytes
FROM t GROUP BY schema_name
