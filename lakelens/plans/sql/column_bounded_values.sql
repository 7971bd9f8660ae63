-- Complete sorted value list (null last, once) of each job_postings column with at most 20 distinct values.
WITH wide AS (
    SELECT job_id::VARCHAR AS job_id, employer_id::VARCHAR AS employer_id, title, city,
           (CASE WHEN NOT isnan(salary_min) THEN salary_min + 0.0 END)::VARCHAR AS salary_min,
           (CASE WHEN NOT isnan(salary_max) THEN salary_max + 0.0 END)::VARCHAR AS salary_max,
           posted_date, status, description
    FROM job_postings
),
cells AS (
    FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
per_column AS (
    SELECT column_name,
           list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)) AS vals,
           bool_or(v IS NULL) AS has_null,
           count(DISTINCT v) AS unique_count
    FROM cells GROUP BY column_name
)
SELECT column_name,
       CASE WHEN has_null THEN list_append(coalesce(vals, []), NULL) ELSE coalesce(vals, []) END AS bounded_values
FROM per_column
WHERE unique_count <= 20
