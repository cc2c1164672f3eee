SELECT pu_location_id, sum(total_amount) AS total_revenue
FROM {{silver_trips}}
GROUP BY pu_location_id
ORDER BY round(sum(total_amount), 2) DESC, pu_location_id NULLS LAST
LIMIT 10
