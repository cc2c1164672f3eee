SELECT report, pickup_date, pickup_hour, service_type, pu_location_id, total_revenue, total_trips
FROM (
    SELECT 'revenue_by_day' AS report, * FROM {{report_revenue_by_day}}
    UNION ALL BY NAME SELECT 'demand_by_hour' AS report, * FROM {{report_demand_by_hour}}
    UNION ALL BY NAME SELECT 'top_zones_by_revenue' AS report, * FROM {{report_top_zones_by_revenue}}
)
