SELECT pickup_date, service_type,
       (row_number() OVER (PARTITION BY pickup_date, service_type ORDER BY round(revenue, 2) DESC, pu_location_id))
           ::INTEGER AS revenue_rank,
       pu_location_id, zone_name, trips, revenue
FROM {{gold_daily_revenue_by_zone}} LEFT JOIN taxi_zones ON location_id = pu_location_id
WHERE pu_location_id IS NOT NULL
QUALIFY revenue_rank <= 3
