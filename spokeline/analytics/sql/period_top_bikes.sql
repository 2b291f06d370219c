WITH totals AS (
    SELECT period_type,
           date_trunc(period_type, trip_date)::DATE AS period_start,
           bike_id,
           sum(total_duration) AS total_duration,
           sum(trips)::BIGINT AS trips,
           count(*)::INT AS active_days
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_type FROM {{bike_days}})
    GROUP BY ALL
)
FROM totals
QUALIFY total_duration = max(total_duration) OVER (PARTITION BY period_type, period_start)
