SELECT 'bronze' AS table_name, feed AS service_type, count(*) AS row_count, count(*) AS trips, NULL::DOUBLE AS revenue
FROM {{raw_pickups}} GROUP BY feed
UNION ALL
SELECT 'silver', service_type, count(*), count(*), sum(total_amount)
FROM {{silver_trips}} GROUP BY service_type
UNION ALL
SELECT 'daily_revenue_by_zone', service_type, count(*), sum(trips)::BIGINT, sum(revenue)
FROM {{gold_daily_revenue_by_zone}} GROUP BY service_type
UNION ALL
SELECT 'hourly_demand_by_zone', service_type, count(*), sum(trips)::BIGINT, NULL
FROM {{gold_hourly_demand_by_zone}} GROUP BY service_type
