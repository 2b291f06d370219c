SELECT concat(max_date, ',', bike_id, ',', max_duration) AS line FROM stored_winners
