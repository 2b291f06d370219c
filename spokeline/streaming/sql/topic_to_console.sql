SELECT * EXCLUDE (sent_at, payload, undecodable) FROM {{sent_trips}}
