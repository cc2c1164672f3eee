WITH trips AS (
    SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, try_cast(PUlocationID AS INTEGER) AS pu_location_id,
           translate(nullif(trim(dispatching_base_num, ' '), ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base_num
    FROM fhv_tripdata
    WHERE dropOff_datetime >= pickup_datetime
      AND epoch(date_trunc('second', dropOff_datetime)) - epoch(date_trunc('second', pickup_datetime)) <= 36000
), weighted AS (
    SELECT *, if(pu_location_id IS NULL, NULL, count(*) OVER base / count(pu_location_id) OVER base) AS weight
    FROM trips
    WINDOW base AS (PARTITION BY pickup_month, base_num)
), scaled AS (
    SELECT *, if(count(weight) OVER whole = 0, 1, weight * count(*) OVER whole / sum(weight) OVER whole) AS stands_for
    FROM weighted
    WINDOW whole AS (PARTITION BY pickup_month)
)
SELECT pickup_month, pu_location_id, count(pu_location_id) AS located_trips, sum(stands_for) AS estimated_trips
FROM scaled
WHERE stands_for IS NOT NULL
GROUP BY ALL
