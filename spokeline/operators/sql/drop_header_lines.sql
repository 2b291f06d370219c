FROM {{lines_without_header}}
