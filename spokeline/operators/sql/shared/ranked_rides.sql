-- Trips with both stations and a positive duration, with their position among the n of their route.
SELECT *,
       row_number() OVER (PARTITION BY start_station_id, end_station_id ORDER BY seconds) AS place,
       count(*) OVER (PARTITION BY start_station_id, end_station_id) AS n
FROM {{dated_trips}}
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND seconds > 0
