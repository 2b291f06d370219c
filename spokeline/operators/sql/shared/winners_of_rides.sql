-- The daily winners of a relation named rides, which the including statement defines.
SELECT timezone('UTC', start_date)::DATE AS max_date,
       bike_id,
       least(greatest(trunc(sum(duration::DOUBLE)), -2147483648), 2147483647)::INT AS max_duration
FROM rides
WHERE start_date IS NOT NULL AND isfinite(duration)
GROUP BY max_date, bike_id
QUALIFY sum(duration::DOUBLE) = max(sum(duration::DOUBLE)) OVER (PARTITION BY max_date)
