WITH yellow_tripdata AS (SELECT * EXCLUDE (src_file), count(*) AS copies FROM yellow_tripdata GROUP BY ALL),
     green_tripdata AS (SELECT * EXCLUDE (src_file), count(*) AS copies FROM green_tripdata GROUP BY ALL),
     fhvhv_tripdata AS (SELECT * EXCLUDE (src_file), count(*) AS copies FROM fhvhv_tripdata GROUP BY ALL)
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       fare_amount, tip_amount, total_amount, service_type, duration_min, pickup_date, pickup_hour, copies
FROM {{conformed_trips}}
WHERE reason IS NULL
