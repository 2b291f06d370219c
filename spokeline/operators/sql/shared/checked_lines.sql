-- The raw lines split at every comma, with their typed values and first fault.
SELECT file_name, line_no,
       len(f)::INT AS field_count,
       TRY_CAST(regexp_extract(f[2], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS duration,
       timezone('UTC', try_strptime(f[3], '%m/%d/%Y %H:%M')) AS start_date,
       timezone('UTC', try_strptime(f[6], '%m/%d/%Y %H:%M')) AS end_date,
       f[9] AS bike_id,
       CASE WHEN field_count < 11 THEN 'short'
            WHEN duration IS NULL THEN 'duration'
            WHEN start_date IS NULL THEN 'start_date'
            WHEN end_date IS NULL THEN 'end_date' END AS fault
FROM (SELECT *, string_split(line_text, ',') AS f FROM {{lines_without_header}})
