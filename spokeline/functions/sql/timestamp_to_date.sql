SELECT id, timezone('UTC', start_date)::DATE AS start_day, timezone('UTC', end_date)::DATE AS end_day FROM trips
