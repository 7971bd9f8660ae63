-- The first 10 000 candidates rows ordered by every column ascending, nulls first, NaN after all numbers.
SELECT * FROM candidates
ORDER BY candidate_id NULLS FIRST, first_name COLLATE "C" NULLS FIRST, last_name COLLATE "C" NULLS FIRST,
         email COLLATE "C" NULLS FIRST, phone COLLATE "C" NULLS FIRST, date_of_birth COLLATE "C" NULLS FIRST,
         city COLLATE "C" NULLS FIRST, zip COLLATE "C" NULLS FIRST, years_experience NULLS FIRST,
         skills COLLATE "C" NULLS FIRST, resume_text COLLATE "C" NULLS FIRST, created_at NULLS FIRST
LIMIT 10000
