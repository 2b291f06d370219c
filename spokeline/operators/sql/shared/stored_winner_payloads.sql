-- The stored winners spelled as JSON messages.
SELECT concat('{"max_date":"', max_date, '","bike_id":', bike_id, ',"max_duration":' || max_duration, '}') AS payload
FROM stored_winners
