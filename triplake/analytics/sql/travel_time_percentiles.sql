SELECT origin.borough AS pu_borough, destination.borough AS do_borough, pickup_hour, count(*) AS trips,
       quantile_cont(duration_min, 0.5) AS p50_min, quantile_cont(duration_min, 0.9) AS p90_min,
       60 * sum(trip_distance) / sum(duration_min) AS mph
FROM {{silver_trips}}
LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
WHERE duration_min > 0
GROUP BY ALL
