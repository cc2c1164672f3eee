WITH pickups AS (
    SELECT *, coalesce(pickup < TIMESTAMP '2024-07-15', false) AS is_old
    FROM (
        SELECT 'bronze' AS table_name, feed AS service_type, pickup FROM {{raw_pickups}}
        UNION ALL SELECT 'silver', service_type, pickup_datetime FROM {{silver_trips}}
    )
)
SELECT table_name, service_type, count(*) FILTER (NOT is_old) AS rows_kept, count(*) FILTER (is_old) AS rows_archived,
       min(pickup) FILTER (NOT is_old) AS first_kept, max(pickup) FILTER (is_old) AS last_archived
FROM pickups
GROUP BY ALL
