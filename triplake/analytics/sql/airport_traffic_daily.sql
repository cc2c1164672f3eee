WITH silver AS {{silver_trips}}, ends AS (
    SELECT *, pu_location_id AS airport_id, 'from_airport' AS direction FROM silver
    UNION ALL SELECT *, do_location_id, 'to_airport' FROM silver
)
SELECT airport_id, pickup_date, direction, service_type, zone_name,
       count(*) AS trips, sum(total_amount) AS revenue, avg(duration_min) AS avg_duration_min
FROM ends JOIN taxi_zones ON location_id = airport_id AND service_zone = 'airport'
GROUP BY ALL
