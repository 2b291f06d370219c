-- Ride time per day and bike, over trips with a start, a bike and a finite duration.
SELECT trip_date, bike_id, sum(seconds) AS total_duration, count(*) AS trips
FROM {{dated_trips}}
WHERE trip_date IS NOT NULL AND bike_id IS NOT NULL AND seconds IS NOT NULL
GROUP BY ALL
