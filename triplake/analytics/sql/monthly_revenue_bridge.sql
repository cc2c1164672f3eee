WITH zones AS (
    SELECT service_type, date_trunc('month', pickup_datetime) AS month_start, pu_location_id,
           count(*) AS trips, sum(total_amount) AS revenue
    FROM {{silver_trips}}
    GROUP BY ALL
), months AS (
    SELECT later.service_type, later.month_start, sum(later.trips) AS trips, sum(later.revenue) AS revenue,
           coalesce(sum(later.revenue - later.trips * earlier.revenue / earlier.trips), 0) AS price_effect
    FROM zones AS later
    LEFT JOIN zones AS earlier
      ON earlier.service_type = later.service_type
     AND earlier.pu_location_id IS NOT DISTINCT FROM later.pu_location_id
     AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
    GROUP BY ALL
)
SELECT later.service_type, strftime(later.month_start, '%Y-%m') AS pickup_month, earlier.revenue AS previous_revenue,
       (later.trips - earlier.trips) * earlier.revenue / earlier.trips AS volume_effect,
       later.revenue - earlier.revenue - volume_effect - later.price_effect AS mix_effect,
       later.price_effect, later.revenue
FROM months AS later
JOIN months AS earlier
  ON earlier.service_type = later.service_type AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
