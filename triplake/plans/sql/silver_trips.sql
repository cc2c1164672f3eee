SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       fare_amount, tip_amount, total_amount, service_type, duration_min, pickup_date, pickup_hour
FROM {{conformed_trips}}
WHERE reason IS NULL
