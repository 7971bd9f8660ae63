-- Per session and single-valued section: the capture with the greatest seq.
SELECT session_id, section, seq, captured_at, fields
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, section ORDER BY seq DESC) AS r
    FROM captures WHERE section IN ('business_opportunity', 'nfrs', 'reusability_requirements')
) WHERE r = 1
