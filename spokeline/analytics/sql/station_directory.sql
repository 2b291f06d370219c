WITH mentions AS (
    SELECT start_station_id AS station_id, start_station_name AS spelling, start_date AS seen FROM trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_date FROM trips
),
merged AS (
    SELECT station_id,
           nfc_normalize(lower(trim(spelling, ' '))) AS name_key,
           first(spelling ORDER BY uses DESC, spelling) AS station_name,
           count(*) AS mentions,
           min(seen) AS first_seen,
           max(seen) AS last_seen
    FROM (SELECT *, count(*) OVER (PARTITION BY station_id, spelling) AS uses FROM mentions)
    WHERE station_id IS NOT NULL AND trim(spelling, ' ') <> ''
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY mentions DESC, name_key) = 1 AS main FROM merged
