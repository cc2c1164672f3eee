SELECT pu_location_id, service_type, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_miles, avg(duration_min) AS avg_duration_min,
       count(DISTINCT pickup_date) AS active_days
FROM {{silver_trips}}
WHERE pickup_date BETWEEN '2024-06-24' AND '2024-07-21'
GROUP BY ALL
