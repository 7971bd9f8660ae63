-- First of six date formats that every non-empty value of each date-like raw_employers column fits.
-- loaded_at is a timestamp column: written as a date when all values are midnight, else with the time.
WITH midnight AS (
    SELECT bool_and(date_trunc('day', loaded_at AT TIME ZONE 'UTC') = loaded_at AT TIME ZONE 'UTC') AS all_midnight
    FROM raw_employers
),
cells AS (
    SELECT 'loaded_at' AS column_name,
           CASE WHEN all_midnight THEN strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%d')
                ELSE (loaded_at AT TIME ZONE 'UTC')::VARCHAR END AS v
    FROM raw_employers, midnight
),
tested AS (SELECT * FROM cells WHERE v IS NOT NULL AND v <> ''),
fits AS (
    SELECT column_name,
           count(*) AS values_tested,
           count(*) FILTER (WHERE regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL) AS f1,
           count(*) FILTER (WHERE regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(v, '%m/%d/%Y') IS NOT NULL) AS f2,
           count(*) FILTER (WHERE regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(v, '%d/%m/%Y') IS NOT NULL) AS f3,
           count(*) FILTER (WHERE regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS f4,
           count(*) FILTER (WHERE regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(v, '%m/%d/%Y %H:%M:%S') IS NOT NULL) AS f5,
           count(*) FILTER (WHERE regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(v, '%Y-%m-%dT%H:%M:%S') IS NOT NULL) AS f6
    FROM tested GROUP BY column_name
)
SELECT 'loaded_at' AS column_name, coalesce(values_tested, 0) AS values_tested,
       CASE WHEN coalesce(values_tested, 0) = 0 THEN NULL
            WHEN f1 = values_tested THEN '%Y-%m-%d'
            WHEN f2 = values_tested THEN '%m/%d/%Y'
            WHEN f3 = values_tested THEN '%d/%m/%Y'
            WHEN f4 = values_tested THEN '%Y-%m-%d %H:%M:%S'
            WHEN f5 = values_tested THEN '%m/%d/%Y %H:%M:%S'
            WHEN f6 = values_tested THEN '%Y-%m-%dT%H:%M:%S'
       END AS date_format
FROM (SELECT 1) LEFT JOIN fits ON true
