WITH wins AS (
    FROM {{bike_days}}
    QUALIFY total_duration = max(total_duration) OVER (PARTITION BY trip_date)
),
marked AS (
    SELECT *,
           count(*) OVER (PARTITION BY trip_date) > 1 AS is_shared,
           trip_date - row_number() OVER (PARTITION BY bike_id ORDER BY trip_date)::INT AS streak
    FROM wins
)
SELECT bike_id,
       count(*) AS wins,
       count(*) FILTER (is_shared) AS shared_wins,
       min(trip_date) AS first_win,
       max(trip_date) AS last_win,
       list_max(map_values(histogram(streak)))::INT AS longest_streak,
       max(total_duration) AS best_total
FROM marked
GROUP BY bike_id
