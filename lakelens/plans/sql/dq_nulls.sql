-- Rows of candidates and rows whose email is null.
SELECT 'candidates' AS table_name, 'email' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE email IS NULL) AS null_count
FROM candidates
