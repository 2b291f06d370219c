SELECT * EXCLUDE (partition_no, offset_no, sent_at, payload, undecodable),
       sent_at AS updated_at,
       count(*) OVER (PARTITION BY id) AS deliveries
FROM {{sent_trips}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
