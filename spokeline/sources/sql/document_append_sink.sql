FROM trips
