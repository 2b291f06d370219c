SELECT file_name, line_no,
       string_split(line_text, ',')[2] AS field,
       TRY_CAST(regexp_extract(field, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS duration
FROM trip_lines
