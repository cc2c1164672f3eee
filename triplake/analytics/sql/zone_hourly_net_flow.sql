WITH silver AS {{silver_trips}}, ends AS (
    SELECT pu_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, -1 AS inflow FROM silver
    UNION ALL SELECT do_location_id, date_trunc('hour', dropoff_datetime), 1 FROM silver
)
SELECT location_id, hour_start, count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
       sum(inflow)::BIGINT AS net_inflow,
       (sum(sum(inflow)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM ends
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_start
