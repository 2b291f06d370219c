WITH spans AS (FROM {{dated_trips}} WHERE end_date > start_date)
SELECT starts.trip_date, count(*) AS peak_trips, peak_at
FROM (SELECT DISTINCT trip_date, start_date AS peak_at FROM spans) AS starts
JOIN spans ON start_date <= peak_at AND peak_at < end_date
GROUP BY starts.trip_date, peak_at
QUALIFY row_number() OVER (PARTITION BY starts.trip_date ORDER BY peak_trips DESC, peak_at) = 1
