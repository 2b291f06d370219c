SELECT nullif(translate(COLUMNS('^id$|station|subscription_type|zip_code'), chr(13) || chr(10), '  '), ''),
       date_trunc('minute', COLUMNS('_date$')),
       duration,
       bike_id
FROM trips
