SELECT bike_id,
       lag(end_station_id) OVER in_order AS from_station_id,
       start_station_id AS to_station_id,
       lag(end_date) OVER in_order AS left_at,
       start_date AS found_at
FROM (SELECT DISTINCT bike_id, start_date, end_date, start_station_id, end_station_id FROM trips)
WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
WINDOW in_order AS (PARTITION BY bike_id ORDER BY start_date, end_date, start_station_id, end_station_id)
QUALIFY from_station_id <> to_station_id
