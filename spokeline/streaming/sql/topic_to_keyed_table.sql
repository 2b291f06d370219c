WITH sent AS (SELECT * EXCLUDE (sent_at) FROM {{latest_sent_winners}})
FROM sent
UNION ALL
FROM stored_winners ANTI JOIN sent USING (max_date, bike_id)
