WITH silver AS {{silver_trips}}, changes AS (
    SELECT service_type, pickup_datetime AS instant, 1 AS change FROM silver
    UNION ALL SELECT service_type, dropoff_datetime, -1 FROM silver
    UNION ALL SELECT service_type, dropoff_datetime::DATE::TIMESTAMP, 0 FROM silver
), levels AS (
    SELECT service_type, instant, sum(change) OVER (PARTITION BY service_type ORDER BY instant) AS under_way
    FROM changes
)
SELECT service_type, strftime(instant, '%Y-%m-%d') AS service_date, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY 1, 2
