-- Candidates with text trimmed of space, tab, CR and LF, blanks as null, all-null and repeated rows dropped.
WITH t AS (
    SELECT candidate_id,
           nullif(regexp_replace(first_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS first_name,
           nullif(regexp_replace(last_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS last_name,
           nullif(regexp_replace(email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS email,
           nullif(regexp_replace(phone, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS phone,
           nullif(regexp_replace(date_of_birth, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS date_of_birth,
           nullif(regexp_replace(city, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS city,
           nullif(regexp_replace(zip, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS zip,
           years_experience,
           nullif(regexp_replace(skills, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS skills,
           nullif(regexp_replace(resume_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS resume_text,
           created_at
    FROM candidates
)
SELECT DISTINCT * FROM t
WHERE NOT (candidate_id IS NULL AND first_name IS NULL AND last_name IS NULL AND email IS NULL AND phone IS NULL
           AND date_of_birth IS NULL AND city IS NULL AND zip IS NULL AND years_experience IS NULL AND skills IS NULL
           AND resume_text IS NULL AND created_at IS NULL)
