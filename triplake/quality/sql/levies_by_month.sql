-- Column names ignore case here, so Airport_fee holds the fee of both the yellow and the fhvhv feed.
WITH trips AS (
    SELECT * FROM {{conformed_trips}} WHERE reason IS NULL
), amounts AS (
    SELECT service_type, pickup_date, 'congestion_surcharge' AS levy, congestion_surcharge AS amount FROM trips
    UNION ALL SELECT service_type, pickup_date, 'airport_fee', Airport_fee FROM trips WHERE service_type != 'green'
    UNION ALL SELECT service_type, pickup_date, 'mta_tax', mta_tax FROM trips WHERE service_type != 'fhvhv'
    UNION ALL SELECT service_type, pickup_date, 'improvement_surcharge', improvement_surcharge
              FROM trips WHERE service_type != 'fhvhv'
    UNION ALL SELECT service_type, pickup_date, 'sales_tax', sales_tax FROM trips WHERE service_type = 'fhvhv'
    UNION ALL SELECT service_type, pickup_date, 'bcf', bcf FROM trips WHERE service_type = 'fhvhv'
)
SELECT service_type, pickup_date[:7] AS pickup_month, levy,
       count(*) FILTER (isfinite(amount) AND amount > 0) AS charged_trips,
       count(*) FILTER (isfinite(amount) IS NOT true) AS unreported_trips,
       sum(if(isfinite(amount) AND amount > 0, amount, 0)) AS charged,
       sum(if(isfinite(amount) AND amount < 0, -amount, 0)) AS refunded,
       sum(if(isfinite(amount), amount, 0)) AS net_amount
FROM amounts
GROUP BY ALL
