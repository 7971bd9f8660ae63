-- Rows of each candidates text column holding a character other than a letter, digit, underscore or space.
WITH wide AS (
    SELECT first_name, last_name, email, phone, date_of_birth, city, zip, skills, resume_text FROM candidates
),
cells AS (
    FROM wide UNPIVOT (v FOR column_name IN (COLUMNS(*)))
),
names AS (SELECT unnest(['first_name', 'last_name', 'email', 'phone', 'date_of_birth', 'city', 'zip', 'skills', 'resume_text']) AS column_name)
SELECT column_name,
       count(v) FILTER (WHERE regexp_matches(v, '[^\p{L}\p{N}_\s\p{Z}\x{85}\x{1C}-\x{1F}]')) AS special_rows,
       count(v) FILTER (WHERE regexp_matches(v, '[^\p{L}\p{N}_\s\p{Z}\x{85}\x{1C}-\x{1F}]')) > 0 AS has_special_chars
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
