SELECT start_station_id, end_station_id,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS origin_share,
       avg(seconds) AS mean_duration,
       min(seconds) FILTER (place = (n + 1) // 2) AS median_duration,
       min(seconds) FILTER (place = (9 * n + 9) // 10) AS p90_duration
FROM {{ranked_rides}}
GROUP BY start_station_id, end_station_id
