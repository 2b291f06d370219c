WITH versions AS (SELECT *, count(*) AS repeats FROM trips GROUP BY ALL)
SELECT * EXCLUDE (repeats),
       sum(repeats) OVER (PARTITION BY id)::BIGINT AS copies,
       count(*) OVER (PARTITION BY id) AS versions
FROM versions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY end_date DESC NULLS LAST, duration DESC NULLS LAST, start_date, start_station_name, start_station_id,
             end_station_name, end_station_id, bike_id, subscription_type, zip_code
) = 1
UNION ALL
SELECT *, 1 FROM versions WHERE id IS NULL
