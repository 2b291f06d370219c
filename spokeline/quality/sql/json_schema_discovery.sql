WITH RECURSIVE visited AS (
    SELECT partition_no, offset_no, sent_at, '$' AS json_path, doc::JSON AS content FROM {{notes}}
    UNION ALL
    SELECT partition_no, offset_no, sent_at,
           json_path || CASE json_type(content) WHEN 'ARRAY' THEN '[]' ELSE '/' || child.key END,
           child.value
    FROM visited, json_each(content) AS child
    WHERE json_type(content) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
       CASE WHEN content IS NULL THEN CASE json_path WHEN '$' THEN 'invalid' ELSE 'null' END
            WHEN json_type(content) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(content))
            WHEN json_type(content) = 'VARCHAR' THEN 'string'
            ELSE 'number' END AS kind,
       count(*) AS occurrences,
       count(DISTINCT (partition_no, offset_no)) AS messages,
       min(sent_at) AS first_seen,
       max(sent_at) AS last_seen
FROM visited
GROUP BY ALL
