SELECT partition_no,
       to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
       count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (undecodable) AS undecodable,
       count(*) FILTER (delay > 3600) AS late,
       max(delay) AS max_delay
FROM (SELECT *, (epoch_us(sent_at) - epoch_us(end_date)) / 1e6 AS delay FROM {{sent_trips}})
GROUP BY ALL
