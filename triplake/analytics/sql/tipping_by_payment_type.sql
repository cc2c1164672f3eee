WITH paid AS (
    SELECT *, if(isfinite(tip_amount) AND tip_amount > 0, tip_amount, 0) AS tip
    FROM {{conformed_trips}}
    WHERE reason IS NULL AND service_type != 'fhvhv' AND isfinite(fare_amount) AND fare_amount > 0
)
SELECT service_type, payment_type, count(*) AS trips, count(*) FILTER (tip > 0) AS tipped_trips,
       sum(tip) AS tip_total, sum(tip) / sum(fare_amount) AS tip_rate
FROM paid
GROUP BY ALL
