-- Every row of the priced feeds under silver's names, next to its raw columns and the rule it breaks.
WITH feeds AS (
    SELECT *, 'yellow' AS service_type,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT *, 'green' AS service_type,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    FROM green_tripdata
    UNION ALL BY NAME
    SELECT *, 'fhvhv' AS service_type,
           trip_miles AS trip_distance, base_passenger_fare AS fare_amount, tips AS tip_amount,
           base_passenger_fare + tips + tolls + sales_tax + congestion_surcharge AS total_amount
    FROM fhvhv_tripdata
), mapped AS (
    SELECT * REPLACE (coalesce(fare_amount, 0) AS fare_amount,
                      coalesce(tip_amount, 0) AS tip_amount,
                      coalesce(total_amount, 0) AS total_amount),
           try_cast(PULocationID AS INTEGER) AS pu_location_id,
           try_cast(DOLocationID AS INTEGER) AS do_location_id,
           (epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime))) / 60
               AS duration_min,
           strftime(pickup_datetime, '%Y-%m-%d') AS pickup_date,
           hour(pickup_datetime)::INTEGER AS pickup_hour
    FROM feeds
)
SELECT *,
       CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
            WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance NOT BETWEEN 0 AND 200
                THEN 'bad_distance'
            WHEN dropoff_datetime < pickup_datetime THEN 'reversed_time'
            WHEN duration_min > 600 THEN 'too_long'
       END AS reason
FROM mapped
