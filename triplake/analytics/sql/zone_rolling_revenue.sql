WITH daily AS {{gold_daily_revenue_by_zone}}, pairs AS (
    SELECT today.pu_location_id, today.pickup_date, other.revenue, other.trips,
           today.pickup_date::DATE - other.pickup_date::DATE AS age, day(today.pickup_date::DATE) AS day_of_month
    FROM (SELECT DISTINCT pu_location_id, pickup_date FROM daily) AS today
    JOIN daily AS other
      ON other.pu_location_id IS NOT DISTINCT FROM today.pu_location_id AND other.pickup_date <= today.pickup_date
)
SELECT pu_location_id, pickup_date,
       sum(revenue) FILTER (age = 0) AS revenue,
       sum(revenue) FILTER (age <= 6) AS revenue_7d,
       (sum(trips) FILTER (age <= 6))::BIGINT AS trips_7d,
       coalesce(sum(revenue) FILTER (age BETWEEN 7 AND 13), 0) AS previous_7d,
       sum(revenue) FILTER (age < day_of_month) AS month_to_date
FROM pairs
GROUP BY pu_location_id, pickup_date
