FROM {{checked_lines}}
