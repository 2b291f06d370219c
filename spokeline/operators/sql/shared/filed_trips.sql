-- The trips of the dropped CSV files with their origin, bike_id being text.
WITH data_lines AS (
    SELECT * FROM trip_lines
    WHERE regexp_matches(line_text, '[^\x00-\x20]')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
),
split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda raw: nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
           ) AS f
    FROM data_lines
)
SELECT file_name, line_no, arrived_at,
       f[1] AS id,
       TRY_CAST(regexp_extract(f[2], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS FLOAT) AS duration,
       timezone('UTC', try_strptime(f[3], '%m/%d/%Y %H:%M')) AS start_date,
       f[4] AS start_station_name,
       f[5] AS start_station_id,
       timezone('UTC', try_strptime(f[6], '%m/%d/%Y %H:%M')) AS end_date,
       f[7] AS end_station_name,
       f[8] AS end_station_id,
       f[9] AS bike_id,
       f[10] AS subscription_type,
       f[11] AS zip_code
FROM split
