SELECT bike_id, end_date, end_station_id
FROM trips
WHERE bike_id IS NOT NULL AND end_date IS NOT NULL AND end_station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY end_date DESC, end_station_id DESC) = 1
