-- The daily winners of the archive.
WITH rides AS (FROM trips)
FROM {{winners_of_rides}}
