-- Ten most frequent non-null values of each job_postings column with at most 20 distinct values.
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
gated AS (SELECT column_name FROM cells GROUP BY column_name HAVING count(DISTINCT v) <= 20),
counts AS (
    SELECT column_name, v AS value, count(*) AS count
    FROM cells JOIN gated USING (column_name)
    WHERE v IS NOT NULL
    GROUP BY column_name, v
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C" ASC) AS rank
    FROM counts
)
SELECT column_name, rank::INTEGER AS rank, value, count FROM ranked WHERE rank <= 10
