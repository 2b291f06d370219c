SELECT start_station_id, trip_date, bike_id, sum(seconds) AS total_duration, count(*) OVER contest AS bikes
FROM {{dated_trips}}
WHERE start_station_id IS NOT NULL AND trip_date IS NOT NULL AND bike_id IS NOT NULL AND seconds IS NOT NULL
GROUP BY start_station_id, trip_date, bike_id
WINDOW contest AS (PARTITION BY start_station_id, trip_date)
QUALIFY total_duration = max(total_duration) OVER contest
