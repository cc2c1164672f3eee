SELECT pickup_date, pu_location_id, service_type, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_miles, avg(duration_min) AS avg_duration_min
FROM {{silver_trips}}
GROUP BY ALL
