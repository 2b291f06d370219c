SELECT id AS trip, bike_id AS bike, start_station_id AS origin, duration::DOUBLE / 60 AS minutes FROM trips
