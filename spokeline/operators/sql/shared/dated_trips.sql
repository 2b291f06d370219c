-- The archive with each trip's UTC start day and, in seconds, its duration if that is finite.
SELECT *,
       timezone('UTC', start_date)::DATE AS trip_date,
       CASE WHEN isfinite(duration) THEN duration::DOUBLE END AS seconds
FROM trips
