WITH rides AS (
    SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 60e6 AS wait_min
    FROM {{conformed_trips}} LEFT JOIN taxi_zones ON location_id = pu_location_id
    WHERE reason IS NULL AND request_datetime <= pickup_datetime
)
SELECT hvfhs_license_num, borough, wav_request_flag IS NOT DISTINCT FROM 'Y' AS wheelchair,
       count(*) AS trips, avg(wait_min) AS avg_wait_min,
       list(wait_min ORDER BY wait_min)[(9 * count(*) + 9) // 10] AS p90_wait_min,
       count(*) FILTER (wait_min <= 10) AS within_10_min
FROM rides
GROUP BY 1, 2, 3
