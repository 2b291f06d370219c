SELECT bike_id,
       end_station_id AS station_id,
       end_date AS docked_at,
       max(epoch(end_date)) OVER () - epoch(end_date) > 7 * 86400 AS silent
FROM {{sent_trips}}
WHERE bike_id IS NOT NULL AND end_station_id IS NOT NULL AND end_date <= sent_at
QUALIFY row_number() OVER (
    PARTITION BY bike_id ORDER BY end_date DESC, sent_at DESC, partition_no DESC, offset_no DESC
) = 1
