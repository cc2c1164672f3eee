WITH bronze AS (
    WITH yellow_tripdata AS {{yellow_after_reissue}}
    SELECT service_type, pickup_date, count(*) AS bronze_rows, count(reason) AS rejected_rows
    FROM {{conformed_trips}}
    GROUP BY ALL
), silver AS (
    SELECT service_type, pickup_date, count(*) AS trips FROM {{silver_trips}} GROUP BY ALL
)
SELECT service_type, pickup_date, coalesce(bronze_rows, 0) AS bronze_rows, coalesce(rejected_rows, 0) AS rejected_rows,
       coalesce(trips, 0) AS silver_rows, coalesce(trips, 0) AS daily_trips, coalesce(trips, 0) AS hourly_trips,
       coalesce(bronze_rows - rejected_rows, 0) = coalesce(trips, 0) AS balanced
FROM bronze FULL JOIN silver USING (service_type, pickup_date)
