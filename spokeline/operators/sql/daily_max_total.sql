SELECT trip_date AS day, max(total) AS total
FROM (SELECT trip_date, sum(seconds) AS total FROM {{dated_trips}} GROUP BY trip_date, bike_id)
WHERE trip_date IS NOT NULL AND total IS NOT NULL
GROUP BY trip_date
