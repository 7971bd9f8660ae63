-- Per session: distinct messages with content, those holding a personal-data pattern, and the patterns found.
WITH msgs AS (SELECT DISTINCT * FROM messages),
hits AS (
    SELECT session_id, content,
        list_filter([
            CASE WHEN regexp_matches(content, '\b\d{1,2}/\d{1,2}/\d{4}\b|\b\d{4}-\d{2}-\d{2}\b') THEN 'date_of_birth' END,
            CASE WHEN regexp_matches(content, '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b') THEN 'email' END,
            CASE WHEN regexp_matches(content, '\b(MEMBER|MBR|ID)\s*:?\s*[A-Z0-9]{6,}\b') THEN 'member_id' END,
            CASE WHEN regexp_matches(content, '\b(MRN|mrn)\s*:?\s*\d+\b') THEN 'mrn' END,
            CASE WHEN regexp_matches(content, '\b\d{3}[-.]?\d{3}[-.]?\d{4}\b') THEN 'phone' END,
            CASE WHEN regexp_matches(content, '\b\d{3}-?\d{2}-?\d{4}\b') THEN 'ssn' END
        ], lambda x: x IS NOT NULL) AS found
    FROM msgs
)
SELECT session_id,
       count(content) AS messages_scanned,
       count(*) FILTER (WHERE len(found) > 0) AS messages_flagged,
       list_sort(list_distinct(flatten(list(found)))) AS patterns_found
FROM hits GROUP BY session_id
