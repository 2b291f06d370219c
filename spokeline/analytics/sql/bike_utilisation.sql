WITH spans AS (
    SELECT bike_id, epoch(start_date) AS begins, epoch(end_date) AS ends,
           begins > max(ends) OVER (
               PARTITION BY bike_id ORDER BY begins ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS opens
    FROM trips
    WHERE bike_id IS NOT NULL AND end_date > start_date
),
periods AS (
    SELECT bike_id, min(begins) AS begins, max(ends) AS ends, sum(ends - begins) AS ridden
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bike_id ORDER BY begins) AS period_no FROM spans)
    GROUP BY bike_id, period_no
)
SELECT bike_id,
       count(*) AS busy_periods,
       sum(ends - begins) AS busy_seconds,
       sum(ridden) - busy_seconds AS overlap_seconds,
       max(idle) AS longest_idle_seconds,
       busy_seconds / (max(ends) - min(begins)) AS utilisation
FROM (SELECT *, begins - lag(ends) OVER (PARTITION BY bike_id ORDER BY begins) AS idle FROM periods)
GROUP BY bike_id
