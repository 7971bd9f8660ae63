-- The default read-only statement (postings and candidates per city), run as is.
WITH j AS (SELECT city, count(DISTINCT job_id) AS postings FROM job_postings GROUP BY city),
     c AS (SELECT city, count(DISTINCT candidate_id) AS candidates FROM candidates GROUP BY city)
SELECT coalesce(j.city, c.city) AS city, coalesce(postings, 0) AS postings, coalesce(candidates, 0) AS candidates
FROM j FULL OUTER JOIN c ON j.city = c.city
