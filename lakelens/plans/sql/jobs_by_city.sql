-- Distinct job ids per city, city trimmed of white space, empty as null, case kept.
SELECT nullif(regexp_replace(city, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS city,
       count(DISTINCT job_id) AS job_count
FROM job_postings
GROUP BY 1
