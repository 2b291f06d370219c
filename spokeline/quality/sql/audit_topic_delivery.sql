WITH filed AS (SELECT * EXCLUDE (file_name, line_no, arrived_at) FROM {{filed_trips}}),
sent AS (SELECT * EXCLUDE (partition_no, offset_no, sent_at, payload, undecodable) FROM {{sent_trips}}),
one_sided AS ((FROM filed EXCEPT FROM sent) UNION (FROM sent EXCEPT FROM filed))
SELECT id,
       coalesce(in_files, 0) AS file_rows,
       coalesce(on_topic, 0) AS messages,
       CASE WHEN on_topic IS NULL THEN 'file_only'
            WHEN in_files IS NULL THEN 'topic_only'
            WHEN id IN (SELECT id FROM one_sided) THEN 'differs'
            ELSE 'same' END AS status
FROM (SELECT id, count(*) AS in_files FROM filed GROUP BY id)
FULL JOIN (SELECT id, count(*) AS on_topic FROM sent GROUP BY id) USING (id)
WHERE id IS NOT NULL
