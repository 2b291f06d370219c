FROM stored_winners
QUALIFY rank() OVER (PARTITION BY max_date ORDER BY max_duration DESC NULLS LAST) = 1
