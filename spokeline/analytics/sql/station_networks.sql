WITH RECURSIVE links AS (
    SELECT start_station_id AS here, end_station_id AS there FROM trips
    UNION
    SELECT end_station_id, start_station_id FROM trips
),
reach AS (
    SELECT here AS station_id, here AS reached FROM links WHERE here IS NOT NULL
    UNION
    SELECT station_id, there FROM reach JOIN links ON here = reached WHERE there IS NOT NULL
)
SELECT station_id, min(reached) AS network_id, count(*) AS network_size FROM reach GROUP BY station_id
