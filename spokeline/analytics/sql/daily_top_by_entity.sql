WITH mentions AS (
    FROM {{dated_trips}}
    UNPIVOT (entity FOR entity_type IN (start_station_id, end_station_id, zip_code))
    WHERE trip_date IS NOT NULL AND entity <> ''
),
totals AS (
    SELECT trip_date, entity_type, 'trips' AS measure, entity, count(*)::DOUBLE AS max_total FROM mentions GROUP BY ALL
    UNION ALL
    SELECT trip_date, entity_type, 'duration', entity, sum(seconds) FROM mentions GROUP BY ALL
)
FROM totals
QUALIFY max_total = max(max_total) OVER (PARTITION BY trip_date, entity_type, measure)
