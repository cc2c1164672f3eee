SELECT service_type, src_file, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, total_amount, reason
FROM {{conformed_trips}}
WHERE reason IS NOT NULL
