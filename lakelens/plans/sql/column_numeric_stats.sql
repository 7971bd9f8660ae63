-- Min, max, mean and sample standard deviation of the numeric job_postings columns, NaN left out.
WITH wide AS (
    SELECT job_id::DOUBLE AS job_id, employer_id::DOUBLE AS employer_id,
           CASE WHEN NOT isnan(salary_min) THEN salary_min END AS salary_min,
           CASE WHEN NOT isnan(salary_max) THEN salary_max END AS salary_max
    FROM job_postings
),
cells AS (
    FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS std_dev
FROM cells
GROUP BY column_name
