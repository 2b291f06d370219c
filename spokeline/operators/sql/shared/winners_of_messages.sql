-- A relation named messages, which the including statement defines, decoded as winners.
SELECT *,
       TRY_CAST(regexp_extract(doc ->> 'max_date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS max_date,
       CASE WHEN json_type(doc, 'bike_id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'bike_id' AS BIGINT) END AS bike_id,
       CASE WHEN json_type(doc, 'max_duration') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'max_duration' AS BIGINT) END AS max_duration
FROM {{message_objects}}
