WITH movements AS (
    SELECT start_station_id AS station_id, start_date AS moved_at, -1 AS change FROM trips
    UNION ALL
    SELECT end_station_id, end_date, 1 FROM trips
),
hours AS (
    SELECT station_id,
           to_timestamp(floor(epoch(moved_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER (change < 0) AS departures,
           count(*) FILTER (change > 0) AS arrivals
    FROM movements
    WHERE station_id IS NOT NULL AND moved_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(arrivals - departures) OVER (
           PARTITION BY station_id, timezone('UTC', hour_start)::DATE ORDER BY hour_start
       )::BIGINT AS day_balance
FROM hours
