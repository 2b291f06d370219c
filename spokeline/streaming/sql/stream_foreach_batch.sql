SELECT partition_no, count(*) AS messages FROM trip_messages GROUP BY partition_no
