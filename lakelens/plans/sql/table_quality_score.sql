-- Quality score per table: mean over columns of 100 minus null, key-uniqueness and rarity penalties,
-- on null and distinct percentages rounded half up to 2 decimals; mean rounded half up to 2 decimals.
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
