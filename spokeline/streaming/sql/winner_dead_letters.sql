SELECT partition_no, offset_no, reason, payload FROM {{sent_winners}} WHERE reason IS NOT NULL
