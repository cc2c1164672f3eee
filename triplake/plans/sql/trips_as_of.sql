WITH latest AS (
    SELECT * FROM {{change_feed_decode}}
    WHERE status = 'ok' AND changed_at <= TIMESTAMP '2024-08-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY lsn DESC) = 1
)
SELECT trip_id, lsn, changed_at, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, fare_amount, tip_amount, total_amount, service_type
FROM latest
WHERE op != 'd'
