SELECT service_type, pickup_datetime, pu_location_id, do_location_id, trip_distance, fare_amount,
       quantile_disc(fare_amount, 0.5) OVER route AS median_fare, count(*) OVER route AS route_trips
FROM {{silver_trips}}
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND isfinite(fare_amount) AND fare_amount > 0
WINDOW route AS (PARTITION BY service_type, pu_location_id, do_location_id)
QUALIFY route_trips >= 3 AND (fare_amount > 2 * median_fare OR fare_amount < median_fare / 2)
