-- The trips of the dropped CSV files with their origin, bike_id being an integer.
SELECT * REPLACE (TRY_CAST(regexp_extract(bike_id, '^[+-]?[0-9]+$') AS BIGINT) AS bike_id)
FROM {{filed_trips}}
