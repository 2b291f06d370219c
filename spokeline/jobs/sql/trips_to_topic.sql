WITH sent AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(duration) THEN duration END AS duration,
        date_trunc('millisecond', start_date) AS start_date,
        date_trunc('millisecond', end_date) AS end_date,
        bike_id::VARCHAR AS bike_id
    )
    FROM trips
)
SELECT *,
       list_count([id, duration::VARCHAR, start_date::VARCHAR, start_station_name, start_station_id, end_date::VARCHAR,
                   end_station_name, end_station_id, bike_id, subscription_type, zip_code])::INT AS key_count
FROM sent
