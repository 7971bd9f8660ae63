-- For each candidates column, its first 100 non-null values (NaN as null) under the full-row order, as text.
WITH ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY candidate_id NULLS FIRST, first_name COLLATE "C" NULLS FIRST, last_name COLLATE "C" NULLS FIRST,
                 email COLLATE "C" NULLS FIRST, phone COLLATE "C" NULLS FIRST, date_of_birth COLLATE "C" NULLS FIRST,
                 city COLLATE "C" NULLS FIRST, zip COLLATE "C" NULLS FIRST, years_experience NULLS FIRST,
                 skills COLLATE "C" NULLS FIRST, resume_text COLLATE "C" NULLS FIRST, created_at NULLS FIRST) AS r
    FROM candidates
),
cells AS (
    SELECT r, column_name, v FROM (
        SELECT r, candidate_id::VARCHAR AS candidate_id, first_name, last_name, email, phone, date_of_birth, city, zip,
               (CASE WHEN NOT isnan(years_experience) THEN years_experience + 0.0 END)::VARCHAR AS years_experience,
               skills, resume_text, (created_at AT TIME ZONE 'UTC')::VARCHAR AS created_at
        FROM ordered
    ) UNPIVOT (v FOR column_name IN (COLUMNS(* EXCLUDE (r))))
),
ranked AS (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY r) AS position FROM cells)
SELECT column_name, position::INTEGER AS position, v AS value FROM ranked WHERE position <= 100
