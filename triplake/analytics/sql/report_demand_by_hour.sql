SELECT pickup_hour, service_type, count(*) AS total_trips
FROM {{silver_trips}}
GROUP BY ALL
ORDER BY ALL
