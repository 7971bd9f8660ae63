-- Tag text split at every comma, parts untouched; null or empty text gives an empty list.
SELECT id,
       CASE WHEN tags IS NULL OR tags = '' THEN []::VARCHAR[] ELSE string_split(tags, ',') END AS tag_list,
       len(CASE WHEN tags IS NULL OR tags = '' THEN []::VARCHAR[] ELSE string_split(tags, ',') END)::INTEGER AS tag_count
FROM agents
