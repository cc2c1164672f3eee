SELECT pickup_date, service_type, sum(total_amount) AS total_revenue
FROM {{silver_trips}}
GROUP BY ALL
ORDER BY ALL
