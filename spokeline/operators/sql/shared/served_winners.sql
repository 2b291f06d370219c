-- The stored winners after the archive's winners that have a bike were upserted.
WITH computed AS (FROM {{archive_winners}} WHERE bike_id IS NOT NULL)
FROM computed
UNION ALL
FROM stored_winners ANTI JOIN computed USING (max_date, bike_id)
