SELECT trip_date AS day, bike_id, sum(seconds) AS total
FROM {{dated_trips}}
WHERE trip_date IS NOT NULL
GROUP BY trip_date, bike_id
QUALIFY total = max(total) OVER (PARTITION BY trip_date)
