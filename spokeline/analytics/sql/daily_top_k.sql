SELECT trip_date, bike_id,
       rank() OVER (PARTITION BY trip_date ORDER BY total_duration DESC)::INT AS place,
       total_duration,
       max(total_duration) OVER same_day - total_duration AS behind,
       CASE WHEN sum(total_duration) OVER same_day > 0
            THEN total_duration / sum(total_duration) OVER same_day END AS day_share
FROM {{bike_days}}
WINDOW same_day AS (PARTITION BY trip_date)
QUALIFY place <= 10
