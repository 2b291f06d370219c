SELECT grouping(trip_month, start_station_id, subscription)::INT AS rolled_up,
       trip_month, start_station_id, subscription,
       count(*) AS trips,
       count(DISTINCT bike_id) AS bikes,
       sum(seconds) AS total_duration
FROM (
    SELECT *,
           date_trunc('month', trip_date)::DATE AS trip_month,
           nullif(lower(trim(subscription_type, ' ')), '') AS subscription
    FROM {{dated_trips}}
)
GROUP BY CUBE (trip_month, start_station_id, subscription)
HAVING count(*) > 0
