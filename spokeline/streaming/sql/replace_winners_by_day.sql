WITH published AS (
    SELECT max_date, bike_id, max_duration
    FROM {{latest_sent_winners}}
    QUALIFY sent_at = max(sent_at) OVER (PARTITION BY max_date)
)
FROM published
UNION ALL
FROM stored_winners ANTI JOIN published USING (max_date)
