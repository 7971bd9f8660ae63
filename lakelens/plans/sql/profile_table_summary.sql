-- One row per profiled table: rows, top-level columns, quality score (table_quality_score)
-- and estimated size (table_size_estimate).
WITH scores AS (
WITH cells AS (
    SELECT 'candidates' AS table_name, column_name, v FROM (
        SELECT candidate_id::VARCHAR AS candidate_id, first_name, last_name, email, phone, date_of_birth, city, zip,
               (CASE WHEN NOT isnan(years_experience) THEN years_experience + 0.0 END)::VARCHAR AS years_experience,
               skills, resume_text, created_at::VARCHAR AS created_at FROM candidates
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'job_postings', column_name, v FROM (
        SELECT job_id::VARCHAR AS job_id, employer_id::VARCHAR AS employer_id, title, city,
               (CASE WHEN NOT isnan(salary_min) THEN salary_min + 0.0 END)::VARCHAR AS salary_min,
               (CASE WHEN NOT isnan(salary_max) THEN salary_max + 0.0 END)::VARCHAR AS salary_max,
               posted_date, status, description FROM job_postings
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_employers', column_name, v FROM (
        SELECT employer_id::VARCHAR AS employer_id, name, city, industry, website, phone, employee_count,
               loaded_at::VARCHAR AS loaded_at FROM raw_employers
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'messages', column_name, v FROM (
        SELECT message_id, session_id, sent_at::VARCHAR AS sent_at, message_type, content,
               map_from_entries(list_sort(map_entries(metadata)))::VARCHAR AS metadata, agent_id FROM messages
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'captures', column_name, v FROM (
        SELECT session_id, seq::VARCHAR AS seq, captured_at::VARCHAR AS captured_at, section,
               map_from_entries(list_sort(map_entries(fields)))::VARCHAR AS fields FROM captures
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
per_column AS (
    SELECT table_name, column_name, count(*) AS n,
           CASE WHEN count(*) = 0 THEN 0.0 ELSE ((20000 * count(*) FILTER (WHERE v IS NULL) + count(*)) // (2 * count(*))) / 100.0 END AS null_pct,
           CASE WHEN count(*) = 0 THEN 0.0 ELSE ((20000 * count(DISTINCT v) + count(*)) // (2 * count(*))) / 100.0 END AS unique_pct
    FROM cells GROUP BY table_name, column_name
),
scored AS (
    SELECT table_name,
           100 - CASE WHEN null_pct > 50 THEN 30 WHEN null_pct > 20 THEN 15 WHEN null_pct > 10 THEN 5 ELSE 0 END
               - CASE WHEN lower(column_name) LIKE '%id%' AND unique_pct < 90 THEN 20 ELSE 0 END
               - CASE WHEN unique_pct < 1 THEN 10 ELSE 0 END AS score
    FROM per_column
)
SELECT table_name, ((200 * sum(score) + count(*)) // (2 * count(*))) / 100.0 AS data_quality_score
FROM scored GROUP BY table_name
),
sizes AS (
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
),
counts AS (
    SELECT 'candidates' AS table_name, count(*) AS row_count, 12 AS column_count FROM candidates
    UNION ALL SELECT 'job_postings', count(*), 9 FROM job_postings
    UNION ALL SELECT 'raw_employers', count(*), 8 FROM raw_employers
    UNION ALL SELECT 'messages', count(*), 7 FROM messages
    UNION ALL SELECT 'captures', count(*), 5 FROM captures
)
SELECT c.table_name, c.row_count, c.column_count, s.data_quality_score, z.estimated_size_mb
FROM counts c JOIN scores s USING (table_name) JOIN sizes z USING (table_name)
