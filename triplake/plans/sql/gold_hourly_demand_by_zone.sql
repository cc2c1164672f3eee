SELECT pickup_date, pickup_hour, pu_location_id, service_type, count(*) AS trips
FROM {{silver_trips}}
GROUP BY ALL
