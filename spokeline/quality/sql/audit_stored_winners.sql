WITH computed AS {{archive_winners}}
SELECT max_date, bike_id,
       computed.max_duration AS computed_duration,
       held.max_duration AS stored_duration,
       CASE WHEN held.max_date IS NULL THEN 'missing'
            WHEN computed.max_duration = held.max_duration THEN 'match'
            WHEN computed.max_date IS NOT NULL THEN 'differs'
            WHEN held.max_date IN (SELECT max_date FROM computed) THEN 'stale'
            ELSE 'no_trips' END AS status
FROM computed FULL JOIN stored_winners AS held USING (max_date, bike_id)
