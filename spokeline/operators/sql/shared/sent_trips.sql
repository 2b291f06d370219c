-- The messages of the trip topic with their trips, bike_id being text.
WITH messages AS (FROM trip_messages),
members AS (
    SELECT *,
           list_transform(
               json_extract(doc, ['id', 'start_station_name', 'start_station_id', 'end_station_name',
                                  'end_station_id', 'bike_id', 'subscription_type', 'zip_code']),
               lambda member: CASE WHEN json_type(member) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN member ->> '$' END
           ) AS texts,
           list_transform(
               json_extract_string(doc, ['start_date', 'end_date']),
               lambda member: TRY_CAST(regexp_extract(member, '^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$') AS TIMESTAMPTZ)
           ) AS times
    FROM {{message_objects}}
)
SELECT partition_no, offset_no, sent_at, payload,
       texts[1] AS id,
       CASE WHEN json_type(doc, 'duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> 'duration' AS FLOAT) END AS duration,
       times[1] AS start_date,
       texts[2] AS start_station_name,
       texts[3] AS start_station_id,
       times[2] AS end_date,
       texts[4] AS end_station_name,
       texts[5] AS end_station_id,
       texts[6] AS bike_id,
       texts[7] AS subscription_type,
       texts[8] AS zip_code,
       duration IS NULL AND coalesce(list_count(texts) + list_count(times), 0) = 0 AS undecodable
FROM members
