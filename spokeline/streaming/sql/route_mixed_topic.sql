WITH as_winners AS (WITH messages AS (FROM trip_messages) FROM {{winners_of_messages}})
SELECT partition_no, offset_no,
       CASE WHEN list_contains(json_keys(doc), 'max_date') THEN 'winner'
            WHEN list_has_any(json_keys(doc), ['id', 'duration', 'start_date', 'start_station_name', 'start_station_id',
                                               'end_date', 'end_station_name', 'end_station_id', 'bike_id',
                                               'subscription_type', 'zip_code']) THEN 'trip'
            ELSE 'reject' END AS route,
       CASE route WHEN 'winner' THEN max_date ELSE timezone('UTC', start_date)::DATE END AS record_date,
       CASE route WHEN 'winner' THEN as_winners.bike_id::VARCHAR ELSE as_trips.bike_id END AS bike_id
FROM {{sent_trips}} AS as_trips
JOIN as_winners USING (partition_no, offset_no)
