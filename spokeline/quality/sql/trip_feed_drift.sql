WITH sides AS (
    SELECT *, timezone('UTC', start_date)::DATE AS day
    FROM (SELECT true AS is_feed, * FROM {{typed_filed_trips}} UNION ALL BY NAME SELECT false AS is_feed, * FROM trips)
    WHERE start_date IS NOT NULL
), entries AS (
    SELECT trip_date, is_feed, unnest(['start_hour', 'start_station_id', 'end_station_id', 'subscription_type',
                                       'zip_code', 'has_bike', 'duration']) AS feature,
           unnest([hour(timezone('UTC', start_date))::TEXT, start_station_id, end_station_id, subscription_type,
                   zip_code, (bike_id IS NOT NULL)::TEXT, '']) AS label, duration
    FROM sides JOIN (SELECT DISTINCT day AS trip_date FROM sides WHERE is_feed)
        ON isodow(day) = isodow(trip_date) AND (NOT is_feed OR day = trip_date)
), counted AS (
    SELECT trip_date, feature, if(feature = 'duration', duration, 0) AS seconds,
           count(*) FILTER (is_feed AND isfinite(if(feature = 'duration', duration, 0))) AS fed,
           count(*) FILTER (NOT is_feed AND isfinite(if(feature = 'duration', duration, 0))) AS usual
    FROM entries GROUP BY trip_date, feature, seconds, coalesce(label, '')
), shares AS (
    SELECT trip_date, feature, sum(fed) OVER whole::BIGINT AS feed_rows, sum(usual) OVER whole::BIGINT AS baseline_rows,
           fed / feed_rows - usual / baseline_rows AS gap,
           sum(fed) OVER so_far / feed_rows - sum(usual) OVER so_far / baseline_rows AS gap_so_far
    FROM counted
    WINDOW whole AS (PARTITION BY trip_date, feature), so_far AS (PARTITION BY trip_date, feature ORDER BY seconds)
)
SELECT trip_date, feature, feed_rows, baseline_rows,
       CASE WHEN feed_rows = 0 OR baseline_rows = 0 THEN NULL
            WHEN feature = 'duration' THEN max(abs(gap_so_far)) ELSE sum(abs(gap)) / 2 END AS distance
FROM shares GROUP BY trip_date, feature, feed_rows, baseline_rows
