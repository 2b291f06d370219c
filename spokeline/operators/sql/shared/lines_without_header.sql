-- The raw lines that differ from the very first.
FROM trip_lines
WHERE line_text <> (SELECT line_text FROM trip_lines ORDER BY file_name, line_no LIMIT 1)
