WITH rides AS {{sent_trips}}
FROM {{winners_of_rides}}
