SELECT * EXCLUDE (partition_no, offset_no, sent_at, payload, undecodable) FROM {{sent_trips}}
