WITH flagged AS (
    SELECT *,
           row_number() OVER in_order AS place,
           place = 1 OR max_duration IS DISTINCT FROM lag(max_duration) OVER in_order AS is_change
    FROM {{sent_winners}}
    WHERE reason IS NULL
    WINDOW in_order AS (PARTITION BY max_date, bike_id ORDER BY sent_at, partition_no, offset_no)
),
numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY max_date, bike_id ORDER BY place)::INT AS version_no FROM flagged
)
SELECT max_date, bike_id, version_no,
       max_duration::INT AS max_duration,
       count(*) AS messages,
       min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY max_date, bike_id ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY max_date, bike_id, version_no, max_duration
