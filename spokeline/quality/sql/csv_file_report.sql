WITH files AS (
    SELECT file_name,
           count(*) AS line_count,
           min(arrived_at) AS arrived_at,
           list(line_text ORDER BY line_no) AS content,
           arg_min(line_text, line_no) FILTER (regexp_matches(line_text, '[^\x00-\x20]')) AS first_line
    FROM trip_lines
    GROUP BY file_name
),
filed AS (
    SELECT file_name,
           count(*) AS trips,
           count(*) FILTER (duration IS NULL OR start_date IS NULL OR bike_id IS NULL) AS unusable,
           timezone('UTC', min(start_date))::DATE AS first_day,
           timezone('UTC', max(start_date))::DATE AS last_day
    FROM {{typed_filed_trips}}
    GROUP BY file_name
)
SELECT file_name,
       line_count,
       first_line IS NOT DISTINCT FROM 'id,duration,start_date,start_station_name,start_station_id,end_date,'
           || 'end_station_name,end_station_id,bike_id,subscription_type,zip_code' AS header_ok,
       coalesce(trips, 0) AS trips,
       coalesce(unusable, 0) AS unusable,
       first_day,
       last_day,
       nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name), file_name) AS copy_of
FROM files LEFT JOIN filed USING (file_name)
