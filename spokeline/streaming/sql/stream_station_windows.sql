SELECT to_timestamp((floor(epoch(start_date) / 900) - quarters_back) * 900) AS window_start,
       start_station_id,
       count(*) AS trips,
       sum(duration::DOUBLE) AS total_duration
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM {{timely_trips}})
WHERE start_station_id IS NOT NULL
GROUP BY ALL
