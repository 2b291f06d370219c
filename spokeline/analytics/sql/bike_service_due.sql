WITH RECURSIVE days AS (
    SELECT bike_id, trip_date, sum(seconds) AS seconds, count(*) AS rides,
           row_number() OVER (PARTITION BY bike_id ORDER BY trip_date) AS day_no
    FROM {{dated_trips}}
    WHERE trip_date IS NOT NULL AND bike_id IS NOT NULL AND seconds > 0
    GROUP BY bike_id, trip_date
),
counter AS (
    FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.bike_id, days.trip_date,
           days.seconds + CASE WHEN counter.seconds < 72000 THEN counter.seconds ELSE 0 END,
           days.rides + CASE WHEN counter.seconds < 72000 THEN counter.rides ELSE 0 END,
           days.day_no
    FROM counter JOIN days ON days.bike_id = counter.bike_id AND days.day_no = counter.day_no + 1
)
SELECT bike_id,
       row_number() OVER (PARTITION BY bike_id ORDER BY trip_date)::INT AS service_no,
       trip_date AS due_date,
       seconds AS ride_seconds,
       rides AS trips
FROM counter
WHERE seconds >= 72000
