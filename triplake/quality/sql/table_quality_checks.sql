WITH silver AS {{silver_trips}},
daily AS {{gold_daily_revenue_by_zone}},
hourly AS {{gold_hourly_demand_by_zone}},
failures (table_name, rows_checked, check_name, rows_failed) AS (
    SELECT 'silver', count(*),
           unnest(['zone_missing', 'zone_unknown', 'negative_total', 'total_lost', 'zero_duration', 'repeated_row']),
           unnest([
               count(*) FILTER (pu_location_id IS NULL OR do_location_id IS NULL),
               count(*) FILTER (pu_location_id IS NOT NULL AND origin.location_id IS NULL
                             OR do_location_id IS NOT NULL AND destination.location_id IS NULL),
               count(*) FILTER (total_amount < 0),
               count(*) FILTER (total_amount = 0 AND fare_amount > 0),
               count(*) FILTER (duration_min = 0),
               count(*) - count(DISTINCT silver)
           ])
    FROM silver
    LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
    LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
    UNION ALL
    SELECT 'daily', count(*), unnest(['zone_missing', 'negative_revenue', 'repeated_key']),
           unnest([count(*) - count(pu_location_id), count(*) FILTER (round(revenue, 2) < 0),
                   count(*) - count(DISTINCT (pickup_date, pu_location_id, service_type))])
    FROM daily
    UNION ALL
    SELECT 'hourly', count(*), 'repeated_key',
           count(*) - count(DISTINCT (pickup_date, pickup_hour, pu_location_id, service_type))
    FROM hourly
)
SELECT table_name, check_name, rows_checked, rows_failed, rows_failed = 0 AS passed FROM failures
