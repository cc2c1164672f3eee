WITH stages AS (
    SELECT 'initial' AS stage, pickup_date, service_type, 1 AS trips, total_amount AS revenue
    FROM {{conformed_trips}} AS trip
    JOIN {{raw_files}} AS file ON file.feed = trip.service_type AND file.src_file = trip.src_file
    WHERE reason IS NULL AND is_closed
    UNION ALL SELECT 'merged', pickup_date, service_type, trips, revenue FROM {{gold_daily_revenue_by_zone}}
    UNION ALL SELECT 'reissued', pickup_date, service_type, trips, revenue FROM {{reissue_backfill}}
)
SELECT stage, pickup_date, service_type, sum(trips)::BIGINT AS trips, sum(revenue) AS revenue,
       sum(trips)::BIGINT AS hourly_trips
FROM stages
GROUP BY stage, pickup_date, service_type
