SELECT hvfhs_license_num, strftime(date_trunc('week', pickup_datetime), '%Y-%m-%d') AS week_start,
       count(*) AS trips, sum(base_passenger_fare) AS fares, sum(driver_pay) AS pay,
       sum(driver_pay) / sum(base_passenger_fare) AS pay_share,
       60 * sum(driver_pay) / nullif(sum(duration_min), 0) AS pay_per_hour,
       count(*) FILTER (driver_pay > base_passenger_fare) AS subsidised_trips
FROM {{conformed_trips}}
WHERE reason IS NULL AND isfinite(driver_pay) AND isfinite(base_passenger_fare) AND base_passenger_fare > 0
GROUP BY ALL
