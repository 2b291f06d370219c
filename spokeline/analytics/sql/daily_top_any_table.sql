WITH tied AS (
    SELECT ts::DATE AS event_date, user_id, sum(round(value * 100)::BIGINT)::BIGINT AS max_total
    FROM events
    WHERE ts IS NOT NULL AND isfinite(value)
    GROUP BY event_date, user_id
    QUALIFY max_total = max(max_total) OVER (PARTITION BY event_date)
)
SELECT *, user_id IS NOT DISTINCT FROM min(user_id) OVER (PARTITION BY event_date) AS single FROM tied
