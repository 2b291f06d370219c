-- The last message that can be stored for each day and bike.
SELECT max_date, bike_id, max_duration::INT AS max_duration, sent_at
FROM {{sent_winners}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY max_date, bike_id ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
