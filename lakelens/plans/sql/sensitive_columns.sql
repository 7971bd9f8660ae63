-- Columns flagged by name (sensitive_by_name) or by any value match (sensitive_value_matches).
WITH by_name AS (
WITH cols AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('candidates', 'job_postings', 'raw_employers', 'registry_users', 'messages')
),
fragments AS (
    SELECT unnest(['patient_name', 'first_name', 'last_name', 'full_name', 'ssn', 'social_security', 'member_id',
                   'patient_id', 'phone_number', 'telephone', 'mobile', 'email', 'address', 'street', 'city', 'zip',
                   'zipcode', 'date_of_birth', 'dob', 'birth_date', 'medical_record_number', 'mrn', 'account_number']) AS fragment
),
matched AS (
    SELECT c.table_name, c.column_name, f.fragment FROM cols c, fragments f
    WHERE contains(replace(replace(lower(c.column_name), '_', ''), '-', ''), replace(f.fragment, '_', ''))
)
SELECT c.table_name, c.column_name,
       coalesce(list_sort(list(m.fragment) FILTER (WHERE m.fragment IS NOT NULL)), []) AS matched_fragments,
       count(m.fragment) > 0 AS by_name
FROM cols c LEFT JOIN matched m USING (table_name, column_name)
GROUP BY c.table_name, c.column_name
),
by_value AS (
WITH cells AS (
    SELECT 'candidates' AS table_name, column_name, v FROM (
        SELECT candidate_id::VARCHAR AS candidate_id, first_name, last_name, email, phone, date_of_birth, city, zip,
               (years_experience + 0.0)::VARCHAR AS years_experience, skills, resume_text,
               (created_at AT TIME ZONE 'UTC')::VARCHAR AS created_at FROM candidates
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'job_postings', column_name, v FROM (
        SELECT job_id::VARCHAR AS job_id, employer_id::VARCHAR AS employer_id, title, city,
               (salary_min + 0.0)::VARCHAR AS salary_min, (salary_max + 0.0)::VARCHAR AS salary_max,
               posted_date, status, description FROM job_postings
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_employers', column_name, v FROM (
        SELECT employer_id::VARCHAR AS employer_id, name, city, industry, website, phone, employee_count,
               (loaded_at AT TIME ZONE 'UTC')::VARCHAR AS loaded_at FROM raw_employers
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'registry_users', column_name, v FROM (
        SELECT user_id, username, email, role, (created_at AT TIME ZONE 'UTC')::VARCHAR AS created_at FROM registry_users
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'messages', column_name, v FROM (
        SELECT message_id, session_id, (sent_at AT TIME ZONE 'UTC')::VARCHAR AS sent_at, message_type, content, agent_id
        FROM messages
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
patterns AS (
    SELECT * FROM (VALUES
        ('ssn', '\b\d{3}-?\d{2}-?\d{4}\b'),
        ('phone', '\b\d{3}[-.]?\d{3}[-.]?\d{4}\b'),
        ('email', '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b'),
        ('mrn', '\b(MRN|mrn)\s*:?\s*\d+\b'),
        ('member_id', '\b(MEMBER|MBR|ID)\s*:?\s*[A-Z0-9]{6,}\b'),
        ('date_of_birth', '\b\d{1,2}/\d{1,2}/\d{4}\b|\b\d{4}-\d{2}-\d{2}\b')
    ) p(pattern, regex)
),
totals AS (
    SELECT table_name, column_name, count(*) AS n FROM cells GROUP BY table_name, column_name
)
SELECT t.table_name, t.column_name, p.pattern,
       count(c.v) FILTER (WHERE regexp_matches(c.v, p.regex)) AS matched_rows,
       CASE WHEN t.n = 0 THEN 0.0
            ELSE ((20000 * count(c.v) FILTER (WHERE regexp_matches(c.v, p.regex)) + t.n) // (2 * t.n)) / 100.0 END AS matched_percentage
FROM totals t CROSS JOIN patterns p
LEFT JOIN cells c ON c.table_name = t.table_name AND c.column_name = t.column_name
GROUP BY t.table_name, t.column_name, p.pattern, t.n
)
SELECT n.table_name, n.column_name, n.by_name,
       coalesce(bool_or(v.matched_rows > 0), false) AS by_value,
       n.by_name OR coalesce(bool_or(v.matched_rows > 0), false) AS is_potential_phi
FROM by_name n LEFT JOIN by_value v USING (table_name, column_name)
GROUP BY n.table_name, n.column_name, n.by_name
