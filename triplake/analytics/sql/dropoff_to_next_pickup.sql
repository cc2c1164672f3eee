WITH silver AS {{silver_trips}}, waits AS (
    SELECT ending.service_type, ending.do_location_id,
           (epoch_us(starting.pickup_datetime) - epoch_us(ending.dropoff_datetime)) / 60e6 AS wait_min
    FROM silver AS ending
    ASOF LEFT JOIN silver AS starting
      ON starting.service_type = ending.service_type
     AND starting.pu_location_id = ending.do_location_id
     AND ending.dropoff_datetime < starting.pickup_datetime
    WHERE ending.do_location_id IS NOT NULL
)
SELECT service_type, do_location_id, count(*) AS dropoffs, count(*) FILTER (wait_min <= 60) AS followed,
       avg(wait_min) FILTER (wait_min <= 60) AS avg_wait_min
FROM waits
GROUP BY ALL
