SELECT id, duration,
       CASE WHEN NOT isnan(duration)
            THEN least(greatest(trunc(duration::DOUBLE), -2147483648), 2147483647)::INT END AS whole_seconds
FROM trips
