WITH flagged AS (
    SELECT *, epoch(start_date) - lag(epoch(start_date)) OVER (PARTITION BY bike_id ORDER BY start_date) > 3600 AS opens
    FROM {{timely_trips}}
    WHERE bike_id IS NOT NULL
)
SELECT bike_id,
       min(start_date) AS first_start,
       max(start_date) AS last_start,
       count(*) AS trips,
       sum(duration::DOUBLE) AS total_duration
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bike_id ORDER BY start_date) AS session_no FROM flagged)
GROUP BY bike_id, session_no
