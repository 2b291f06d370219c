SELECT * EXCLUDE (sent_at, payload, undecodable)
FROM {{sent_trips}}
WHERE NOT undecodable
QUALIFY coalesce(
    epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY payload ORDER BY sent_at, partition_no, offset_no)
        > 86400000000,
    true
)
