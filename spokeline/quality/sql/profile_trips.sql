WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM trips UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
),
counted AS (
    SELECT column_name, content,
           column_name NOT IN ('duration', 'start_date', 'end_date', 'bike_id') AS is_text,
           sum(weight) AS n
    FROM cells
    GROUP BY ALL
)
SELECT column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS null_count,
       count(content) AS distinct_count,
       coalesce(max(n) FILTER (content IS NOT NULL), 0)::BIGINT AS top_count,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (content = ''), 0)::BIGINT END AS empty_count,
       CASE WHEN is_text THEN max(length(content))::INT END AS max_length
FROM counted
GROUP BY column_name, is_text
