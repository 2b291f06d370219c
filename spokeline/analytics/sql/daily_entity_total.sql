SELECT trip_date, bike_id,
       count(*) AS trips,
       sum(seconds) AS total_duration,
       max(sum(seconds)) OVER (PARTITION BY trip_date) AS day_max
FROM {{dated_trips}}
GROUP BY trip_date, bike_id
