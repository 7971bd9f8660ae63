-- Declared type of every messages column, in lower-case SQL form (string, bigint, timestamp, map<...>).
SELECT column_name,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
           WHEN 'MAP(VARCHAR, VARCHAR)' THEN 'map<string,string>'
           ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name = 'messages'
