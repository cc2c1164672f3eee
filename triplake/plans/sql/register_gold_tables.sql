SELECT 'daily_revenue_by_zone' AS table_name, pickup_date, service_type,
       count(*) AS row_count, sum(trips)::BIGINT AS trips
FROM {{gold_daily_revenue_by_zone}}
GROUP BY ALL
UNION ALL
SELECT 'hourly_demand_by_zone', pickup_date, service_type, count(*), sum(trips)::BIGINT
FROM {{gold_hourly_demand_by_zone}}
GROUP BY ALL
