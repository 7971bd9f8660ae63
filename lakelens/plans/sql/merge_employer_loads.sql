-- One row per employer: the latest load, ties broken by the greatest text columns (null lowest).
SELECT employer_id, name, city, industry, website, phone, employee_count, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY employer_id
        ORDER BY loaded_at DESC NULLS LAST, name DESC NULLS LAST, city DESC NULLS LAST, industry DESC NULLS LAST,
                 website DESC NULLS LAST, phone DESC NULLS LAST, employee_count DESC NULLS LAST) AS r
    FROM raw_employers WHERE employer_id IS NOT NULL
) WHERE r = 1
