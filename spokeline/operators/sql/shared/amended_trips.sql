-- The archive after the last filed line of each id has replaced all rows with that id.
WITH amendments AS (
    SELECT * EXCLUDE (file_name, line_no, arrived_at), file_name AS source_file
    FROM {{typed_filed_trips}}
    WHERE id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
)
FROM amendments
UNION ALL
SELECT *, NULL FROM trips ANTI JOIN amendments USING (id)
