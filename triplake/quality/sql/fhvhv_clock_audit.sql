WITH rides AS (
    SELECT *, epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)) AS seconds
    FROM fhvhv_tripdata
)
SELECT hvfhs_license_num, count(*) AS rides,
       count(*) - count(on_scene_datetime) AS arrival_missing,
       count(*) FILTER (on_scene_datetime < request_datetime) AS arrival_before_request,
       count(*) FILTER (pickup_datetime < request_datetime) AS pickup_before_request,
       count(*) FILTER (pickup_datetime < on_scene_datetime) AS pickup_before_arrival,
       count(*) FILTER (dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
       count(*) FILTER (abs(trip_time - seconds) > 60) AS length_misreported
FROM rides
GROUP BY ALL
