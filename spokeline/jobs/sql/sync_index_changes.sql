SELECT max_date, bike_id,
       CASE WHEN held.bike_id IS NULL THEN 'create' ELSE 'update' END AS action,
       held.max_duration AS old_duration,
       sent.max_duration AS new_duration
FROM {{latest_sent_winners}} AS sent
LEFT JOIN stored_winners AS held USING (max_date, bike_id)
WHERE held.bike_id IS NULL OR held.max_duration IS DISTINCT FROM sent.max_duration
