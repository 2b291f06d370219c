WITH summed AS (
    SELECT timezone('UTC', start_date)::DATE AS trip_date,
           bike_id,
           sent_at AS alerted_at,
           sum(duration::DOUBLE) OVER in_order AS running_total,
           row_number() OVER in_order AS place
    FROM {{sent_trips}}
    WHERE bike_id IS NOT NULL AND isfinite(duration)
    WINDOW in_order AS (PARTITION BY trip_date, bike_id ORDER BY sent_at, partition_no, offset_no)
),
records AS (SELECT max_date AS trip_date, max(max_duration) AS stored_record FROM stored_winners GROUP BY ALL)
SELECT * EXCLUDE (place)
FROM summed JOIN records USING (trip_date)
WHERE running_total > stored_record
QUALIFY place = min(place) OVER (PARTITION BY trip_date, bike_id)
