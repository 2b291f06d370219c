SELECT file_name, line_no, (generate_subscripts(fields, 1) - 1)::INT AS field_no, unnest(fields) AS field
FROM (SELECT *, string_split(line_text, ',') AS fields FROM trip_lines)
