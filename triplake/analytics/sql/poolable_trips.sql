WITH candidates AS (
    SELECT DISTINCT * FROM {{silver_trips}}
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND NOT fare_amount < 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime
                             RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING) - 1 AS partners
    FROM candidates
)
SELECT pu_location_id, count(*) AS trips, count(*) FILTER (partners > 0) AS poolable_trips,
       sum(if(partners > 0, trip_distance, 0)) AS poolable_miles, (sum(partners) // 2)::BIGINT AS partner_pairs
FROM counted
GROUP BY ALL
