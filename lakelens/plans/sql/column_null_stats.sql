-- Null count of every candidates column (NaN counts as null), its share of all rows, nullable flag.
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
       count(*) FILTER (WHERE v IS NULL) AS null_count,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * count(*) FILTER (WHERE v IS NULL) + n) // (2 * n)) / 100.0 END AS null_percentage,
       count(*) FILTER (WHERE v IS NULL) > 0 AS nullable
FROM cells, total
GROUP BY column_name, n
