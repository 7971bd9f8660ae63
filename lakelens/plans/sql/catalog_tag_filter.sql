-- Entries whose tag text contains both 'etl' and 'quality' (ASCII letters folded).
SELECT id, tags FROM agents
WHERE translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%etl%'
  AND translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%quality%'
