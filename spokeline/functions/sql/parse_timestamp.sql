SELECT file_name, line_no,
       string_split(line_text, ',')[3] AS field,
       timezone('UTC', try_strptime(field, '%m/%d/%Y %H:%M')) AS start_date
FROM trip_lines
