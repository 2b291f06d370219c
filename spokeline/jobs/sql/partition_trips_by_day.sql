SELECT * EXCLUDE (seconds) FROM {{dated_trips}}
