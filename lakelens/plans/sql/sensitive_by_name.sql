-- Columns of the scanned tables whose normalised name (lower case, no '_' or '-') contains a fragment
-- of the fixed list (fragment without '_').
WITH cols AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('candidates', 'job_postings', 'raw_employers', 'registry_users', 'messages')
),
fragments AS (
    SELECT unnest(['patient_name', 'first_name', 'last_name', 'full_name', 'ssn', 'social_security', 'member_id',
                   'patient_id', 'phone_number', 'telephone', 'mobile', 'email', 'address', 'street', 'city', 'zip',
                   'zipcode', 'date_of_birth', 'dob', 'birth_date', 'medical_record_number', 'mrn', 'account_number']) AS fragment
),
matched AS (
    SELECT c.table_name, c.column_name, f.fragment FROM cols c, fragments f
    WHERE contains(replace(replace(lower(c.column_name), '_', ''), '-', ''), replace(f.fragment, '_', ''))
)
SELECT c.table_name, c.column_name,
       coalesce(list_sort(list(m.fragment) FILTER (WHERE m.fragment IS NOT NULL)), []) AS matched_fragments,
       count(m.fragment) > 0 AS by_name
FROM cols c LEFT JOIN matched m USING (table_name, column_name)
GROUP BY c.table_name, c.column_name
