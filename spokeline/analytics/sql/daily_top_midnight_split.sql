WITH days AS (
    SELECT bike_id,
           epoch(start_date) AS begins,
           begins + seconds AS ends,
           trip_date + unnest(range(32))::INT AS ridden_on
    FROM {{dated_trips}}
    WHERE bike_id IS NOT NULL AND seconds > 0 AND seconds <= 2592000
)
SELECT ridden_on AS trip_date,
       bike_id,
       sum(least(ends, epoch(ridden_on + 1)) - greatest(begins, epoch(ridden_on))) AS ride_seconds
FROM days
WHERE epoch(ridden_on) < ends
GROUP BY ridden_on, bike_id
QUALIFY ride_seconds = max(ride_seconds) OVER (PARTITION BY ridden_on)
