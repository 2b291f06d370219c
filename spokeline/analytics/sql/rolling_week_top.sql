WITH days AS {{bike_days}},
totals AS (
    SELECT as_of_date, bike_id, sum(total_duration) AS total_duration, count(*)::INT AS active_days
    FROM (SELECT DISTINCT trip_date AS as_of_date FROM days)
    JOIN days ON trip_date BETWEEN as_of_date - 6 AND as_of_date
    GROUP BY ALL
)
FROM totals
QUALIFY total_duration = max(total_duration) OVER (PARTITION BY as_of_date)
