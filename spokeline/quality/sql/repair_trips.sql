WITH pairs AS (
    FROM (SELECT start_station_id AS station, start_station_name AS name FROM trips
          UNION ALL SELECT end_station_id, end_station_name FROM trips)
    WHERE station != '' AND name != ''
), ids AS (
    SELECT name, min(station) AS station FROM pairs GROUP BY name HAVING count(DISTINCT station) = 1
), names AS (
    SELECT station, name FROM pairs GROUP BY station, name
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, name) = 1
), timed AS (
    SELECT *, CASE WHEN duration > 0 AND duration <= 604800 THEN to_seconds(trunc(duration)::BIGINT) END AS ride,
           (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS elapsed
    FROM trips
), mended AS (
    SELECT t AS old, t.* EXCLUDE (ride, elapsed) REPLACE (
        if(ride IS NULL AND elapsed > 0 AND elapsed <= 604800, elapsed::FLOAT, t.duration) AS duration,
        coalesce(t.start_date, t.end_date - ride) AS start_date,
        coalesce(t.end_date, t.start_date + ride) AS end_date,
        coalesce(nullif(t.start_station_name, ''), a.name, t.start_station_name) AS start_station_name,
        coalesce(nullif(t.start_station_id, ''), b.station, t.start_station_id) AS start_station_id,
        coalesce(nullif(t.end_station_name, ''), c.name, t.end_station_name) AS end_station_name,
        coalesce(nullif(t.end_station_id, ''), d.station, t.end_station_id) AS end_station_id)
    FROM timed t
    LEFT JOIN names a ON a.station = t.start_station_id LEFT JOIN ids b ON b.name = t.start_station_name
    LEFT JOIN names c ON c.station = t.end_station_id LEFT JOIN ids d ON d.name = t.end_station_name
)
SELECT * EXCLUDE (old), concat_ws(',',
    if(duration IS DISTINCT FROM old.duration, 'duration', NULL),
    if(start_date IS DISTINCT FROM old.start_date, 'start_date', NULL),
    if(start_station_name IS DISTINCT FROM old.start_station_name, 'start_station_name', NULL),
    if(start_station_id IS DISTINCT FROM old.start_station_id, 'start_station_id', NULL),
    if(end_date IS DISTINCT FROM old.end_date, 'end_date', NULL),
    if(end_station_name IS DISTINCT FROM old.end_station_name, 'end_station_name', NULL),
    if(end_station_id IS DISTINCT FROM old.end_station_id, 'end_station_id', NULL)) AS repaired
FROM mended
