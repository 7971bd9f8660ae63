-- Exact distinct non-null values of every candidates column (NaN left out, -0.0 = 0.0) and share of all rows.
WITH wide AS (
    SELECT candidate_id::VARCHAR AS candidate_id, first_name, last_name, email, phone, date_of_birth, city, zip,
           (CASE WHEN NOT isnan(years_experience) THEN years_experience + 0.0 END)::VARCHAR AS years_experience,
           skills, resume_text, created_at::VARCHAR AS created_at
    FROM candidates
),
cells AS (
    FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
total AS (SELECT count(*) AS n FROM candidates)
SELECT column_name,
       count(DISTINCT v) AS unique_count,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * count(DISTINCT v) + n) // (2 * n)) / 100.0 END AS unique_percentage
FROM cells, total
GROUP BY column_name, n
