-- One profile row per candidates column: type, nulls, distinct values, numeric statistics, frequent and
-- bounded values (columns with at most 20 distinct values), special characters, personal-data flag, date format.
WITH wide AS (
    SELECT candidate_id::VARCHAR AS candidate_id, first_name, last_name, email, phone, date_of_birth, city, zip,
           (CASE WHEN NOT isnan(years_experience) THEN years_experience + 0.0 END)::VARCHAR AS years_experience,
           skills, resume_text, (created_at AT TIME ZONE 'UTC')::VARCHAR AS created_at
    FROM candidates
),
cells AS (FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
total AS (SELECT count(*) AS n FROM candidates),
types AS (
    SELECT * FROM (VALUES ('candidate_id', 'bigint', 1), ('first_name', 'string', 2), ('last_name', 'string', 3),
        ('email', 'string', 4), ('phone', 'string', 5), ('date_of_birth', 'string', 6), ('city', 'string', 7),
        ('zip', 'string', 8), ('years_experience', 'double', 9), ('skills', 'string', 10),
        ('resume_text', 'string', 11), ('created_at', 'timestamp', 12)) t(column_name, data_type, ordinal)
),
stats AS (
    SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS unique_count,
           count(v) FILTER (WHERE regexp_matches(v, '[^\p{L}\p{N}_\s\p{Z}\x{85}\x{1C}-\x{1F}]')) AS special_rows
    FROM cells GROUP BY column_name
),
numeric AS (
    SELECT 'candidate_id' AS column_name, min(candidate_id)::DOUBLE AS min_value, max(candidate_id)::DOUBLE AS max_value,
           avg(candidate_id) AS mean_value, stddev_samp(candidate_id) AS std_dev FROM candidates
    UNION ALL
    SELECT 'years_experience', min(x), max(x), avg(x), stddev_samp(x)
    FROM (SELECT CASE WHEN NOT isnan(years_experience) THEN years_experience END AS x FROM candidates)
),
counts AS (
    SELECT c.column_name, c.v AS value, count(*) AS cnt
    FROM cells c JOIN stats s USING (column_name) WHERE s.unique_count <= 20
    GROUP BY c.column_name, c.v
),
top AS (
    SELECT column_name, list({'value': value, 'count': cnt} ORDER BY cnt DESC, value COLLATE "C") FILTER (WHERE r <= 10) AS top_values
    FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value COLLATE "C") AS r
          FROM counts WHERE value IS NOT NULL)
    GROUP BY column_name
),
bounded AS (
    SELECT column_name,
           CASE WHEN bool_or(value IS NULL) THEN list_append(coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), []), NULL)
                ELSE coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), []) END AS bounded_values
    FROM counts GROUP BY column_name
),
dob AS (
    SELECT count(*) AS t,
        count(*) FILTER (WHERE regexp_full_match(date_of_birth, '\d{4}-\d{1,2}-\d{1,2}') AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL) AS f1,
        count(*) FILTER (WHERE regexp_full_match(date_of_birth, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(date_of_birth, '%m/%d/%Y') IS NOT NULL) AS f2,
        count(*) FILTER (WHERE regexp_full_match(date_of_birth, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(date_of_birth, '%d/%m/%Y') IS NOT NULL) AS f3,
        count(*) FILTER (WHERE regexp_full_match(date_of_birth, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(date_of_birth, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS f4,
        count(*) FILTER (WHERE regexp_full_match(date_of_birth, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(date_of_birth, '%m/%d/%Y %H:%M:%S') IS NOT NULL) AS f5,
        count(*) FILTER (WHERE regexp_full_match(date_of_birth, '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(date_of_birth, '%Y-%m-%dT%H:%M:%S') IS NOT NULL) AS f6
    FROM candidates WHERE date_of_birth IS NOT NULL AND date_of_birth <> ''
),
ts AS (
    SELECT count(created_at) AS t,
           bool_and(date_trunc('day', created_at AT TIME ZONE 'UTC') = created_at AT TIME ZONE 'UTC') AS midnight,
           count(*) FILTER (WHERE date_trunc('second', created_at AT TIME ZONE 'UTC') = created_at AT TIME ZONE 'UTC') AS whole
    FROM candidates WHERE created_at IS NOT NULL
),
dates AS (
    SELECT 'date_of_birth' AS column_name,
           CASE WHEN t = 0 THEN NULL WHEN f1 = t THEN '%Y-%m-%d' WHEN f2 = t THEN '%m/%d/%Y' WHEN f3 = t THEN '%d/%m/%Y'
                WHEN f4 = t THEN '%Y-%m-%d %H:%M:%S' WHEN f5 = t THEN '%m/%d/%Y %H:%M:%S'
                WHEN f6 = t THEN '%Y-%m-%dT%H:%M:%S' END AS date_format FROM dob
    UNION ALL
    SELECT 'created_at', CASE WHEN t = 0 THEN NULL WHEN midnight THEN '%Y-%m-%d' WHEN whole = t THEN '%Y-%m-%d %H:%M:%S' END FROM ts
),
phi AS (
    SELECT column_name,
           bool_or(regexp_matches(v, '\b\d{3}-?\d{2}-?\d{4}\b') OR regexp_matches(v, '\b\d{3}[-.]?\d{3}[-.]?\d{4}\b')
               OR regexp_matches(v, '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b')
               OR regexp_matches(v, '\b(MRN|mrn)\s*:?\s*\d+\b') OR regexp_matches(v, '\b(MEMBER|MBR|ID)\s*:?\s*[A-Z0-9]{6,}\b')
               OR regexp_matches(v, '\b\d{1,2}/\d{1,2}/\d{4}\b|\b\d{4}-\d{2}-\d{2}\b')) AS by_value
    FROM cells GROUP BY column_name
)
SELECT t.column_name, t.data_type, s.null_count > 0 AS nullable, s.null_count,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * s.null_count + n) // (2 * n)) / 100.0 END AS null_percentage,
       s.unique_count,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * s.unique_count + n) // (2 * n)) / 100.0 END AS unique_percentage,
       m.min_value, m.max_value, m.mean_value, m.std_dev,
       CASE WHEN s.unique_count <= 20 THEN coalesce(tp.top_values, []) END AS top_values,
       b.bounded_values,
       CASE WHEN t.data_type = 'string' THEN s.special_rows > 0 END AS has_special_chars,
       t.column_name IN ('first_name', 'last_name', 'email', 'date_of_birth', 'city', 'zip') OR coalesce(p.by_value, false)
           AS is_potential_phi,
       d.date_format
FROM types t JOIN stats s USING (column_name) CROSS JOIN total
LEFT JOIN numeric m USING (column_name) LEFT JOIN top tp USING (column_name)
LEFT JOIN bounded b USING (column_name) LEFT JOIN dates d USING (column_name) LEFT JOIN phi p USING (column_name)
