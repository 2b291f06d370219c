SELECT * EXCLUDE (trip_date, seconds),
       concat_ws(
           ',',
           CASE WHEN coalesce(id, '') = '' THEN 'no_id' END,
           CASE WHEN id <> '' AND count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END,
           CASE WHEN bike_id IS NULL THEN 'no_bike' END,
           CASE WHEN '' IN (coalesce(start_station_id, ''), coalesce(end_station_id, '')) THEN 'no_station' END,
           CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'no_time' END,
           CASE WHEN coalesce(seconds, 0) <= 0 THEN 'bad_duration' END,
           CASE WHEN end_date < start_date THEN 'ends_before_start' END,
           CASE WHEN seconds > 0 AND abs(epoch(end_date) - epoch(start_date) - seconds) > 60 THEN 'time_mismatch' END
       ) AS faults
FROM {{dated_trips}}
