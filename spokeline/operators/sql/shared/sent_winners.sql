-- The messages of the winners topic with their winners, and why they can't be stored.
WITH messages AS (FROM winner_messages)
SELECT *,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN max_date IS NULL THEN 'no_date'
            WHEN bike_id IS NULL THEN 'no_bike'
            WHEN max_duration NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END AS reason
FROM {{winners_of_messages}}
