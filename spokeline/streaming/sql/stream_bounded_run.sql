SELECT partition_no,
       count(*) AS messages,
       min(offset_no) AS first_offset,
       max(offset_no) AS last_offset,
       max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM trip_messages
GROUP BY partition_no
