-- Bytes of all non-null values per table (8 bigint/double/timestamp, UTF-8 length of text,
-- key and value lengths of map entries) and the size in MiB, half up to 2 decimals.
WITH sizes AS (
    SELECT 'candidates' AS table_name, sum(
        CASE WHEN candidate_id IS NULL THEN 0 ELSE 8 END + coalesce(strlen(first_name), 0)
        + coalesce(strlen(last_name), 0) + coalesce(strlen(email), 0)
        + coalesce(strlen(phone), 0) + coalesce(strlen(date_of_birth), 0)
        + coalesce(strlen(city), 0) + coalesce(strlen(zip), 0)
        + CASE WHEN years_experience IS NULL THEN 0 ELSE 8 END + coalesce(strlen(skills), 0)
        + coalesce(strlen(resume_text), 0) + CASE WHEN created_at IS NULL THEN 0 ELSE 8 END
    ) AS total_bytes FROM candidates
    UNION ALL
    SELECT 'job_postings', sum(
        CASE WHEN job_id IS NULL THEN 0 ELSE 8 END + CASE WHEN employer_id IS NULL THEN 0 ELSE 8 END
        + coalesce(strlen(title), 0) + coalesce(strlen(city), 0)
        + CASE WHEN salary_min IS NULL THEN 0 ELSE 8 END + CASE WHEN salary_max IS NULL THEN 0 ELSE 8 END
        + coalesce(strlen(posted_date), 0) + coalesce(strlen(status), 0)
        + coalesce(strlen(description), 0)
    ) FROM job_postings
    UNION ALL
    SELECT 'raw_employers', sum(
        CASE WHEN employer_id IS NULL THEN 0 ELSE 8 END + coalesce(strlen(name), 0)
        + coalesce(strlen(city), 0) + coalesce(strlen(industry), 0)
        + coalesce(strlen(website), 0) + coalesce(strlen(phone), 0)
        + coalesce(strlen(employee_count), 0) + CASE WHEN loaded_at IS NULL THEN 0 ELSE 8 END
    ) FROM raw_employers
    UNION ALL
    SELECT 'messages', sum(
        coalesce(strlen(message_id), 0) + coalesce(strlen(session_id), 0)
        + CASE WHEN sent_at IS NULL THEN 0 ELSE 8 END + coalesce(strlen(message_type), 0)
        + coalesce(strlen(content), 0)
        + coalesce(list_sum(list_transform(map_entries(metadata), lambda e: strlen(e.key) + coalesce(strlen(e.value), 0))), 0)
        + coalesce(strlen(agent_id), 0)
    ) FROM messages
    UNION ALL
    SELECT 'captures', sum(
        coalesce(strlen(session_id), 0) + CASE WHEN seq IS NULL THEN 0 ELSE 8 END
        + CASE WHEN captured_at IS NULL THEN 0 ELSE 8 END + coalesce(strlen(section), 0)
        + coalesce(list_sum(list_transform(map_entries(fields), lambda e: strlen(e.key) + coalesce(strlen(e.value), 0))), 0)
    ) FROM captures
)
SELECT table_name, coalesce(total_bytes, 0)::BIGINT AS total_bytes,
       ((200 * coalesce(total_bytes, 0) + 1048576) // (2 * 1048576)) / 100.0 AS estimated_size_mb
FROM sizes
