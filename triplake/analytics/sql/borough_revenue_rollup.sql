SELECT ['borough_service', 'borough', 'service', 'total'][grouping(borough, service_type) + 1] AS grouping_level,
       borough, service_type, count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_miles
FROM {{silver_trips}} LEFT JOIN taxi_zones ON location_id = pu_location_id
GROUP BY CUBE (borough, service_type)
HAVING count(*) > 0
