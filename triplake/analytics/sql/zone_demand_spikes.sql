WITH hours AS (
    SELECT pu_location_id, pickup_date::DATE AS on_date, pickup_hour, count(*) AS trips
    FROM {{silver_trips}}
    WHERE pu_location_id IS NOT NULL
    GROUP BY ALL
), comparisons AS (
    SELECT *, on_date - unnest([7, 14, 21, 28]) AS earlier_date FROM hours WHERE trips >= 5
)
SELECT later.pu_location_id, later.on_date::VARCHAR AS pickup_date, later.pickup_hour, later.trips,
       avg(coalesce(earlier.trips, 0)) AS baseline, count(*)::INTEGER AS comparison_days
FROM comparisons AS later
LEFT JOIN hours AS earlier
  ON earlier.pu_location_id = later.pu_location_id
 AND earlier.pickup_hour = later.pickup_hour
 AND earlier.on_date = later.earlier_date
WHERE later.earlier_date IN (SELECT on_date FROM hours)
GROUP BY later.pu_location_id, later.on_date, later.pickup_hour, later.trips
HAVING later.trips * count(*) >= 3 * sum(coalesce(earlier.trips, 0))
