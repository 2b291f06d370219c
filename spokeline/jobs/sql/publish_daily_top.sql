SELECT concat('{"max_date":"', max_date, '"', ',"bike_id":' || bike_id, ',"max_duration":', max_duration, '}') AS payload
FROM {{archive_winners}}
