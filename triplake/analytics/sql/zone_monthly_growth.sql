WITH months AS (
    SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY trips DESC))::INTEGER AS trips_rank
    FROM (
        SELECT pu_location_id, date_trunc('month', pickup_datetime) AS month_start, count(*) AS trips
        FROM {{silver_trips}}
        WHERE pu_location_id IS NOT NULL
        GROUP BY ALL
    )
)
SELECT later.pu_location_id, strftime(later.month_start, '%Y-%m') AS pickup_month, later.trips, later.trips_rank,
       coalesce(earlier.trips, 0) AS previous_trips, earlier.trips_rank AS previous_rank,
       (later.trips - earlier.trips) / earlier.trips AS growth
FROM months AS later
LEFT JOIN months AS earlier
  ON earlier.pu_location_id = later.pu_location_id AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
