WITH quartiles AS (
    SELECT *,
           min(seconds) FILTER (place = (n + 3) // 4) OVER route AS q1,
           min(seconds) FILTER (place = (3 * n + 3) // 4) OVER route AS q3
    FROM {{ranked_rides}}
    WHERE n >= 20
    WINDOW route AS (PARTITION BY start_station_id, end_station_id)
)
SELECT id, bike_id, start_date, start_station_id, end_station_id, duration, q3 + 3 * (q3 - q1) AS upper_limit
FROM quartiles
WHERE seconds > upper_limit
