SELECT partition_no, offset_no, max_date, bike_id, max_duration FROM {{sent_winners}}
