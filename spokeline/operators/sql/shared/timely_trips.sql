-- The trips that were sent from 0 to 24 hours after their start.
FROM {{sent_trips}}
WHERE epoch_us(sent_at) - epoch_us(start_date) BETWEEN 0 AND 86400000000
