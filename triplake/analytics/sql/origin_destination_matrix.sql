SELECT pu_location_id, do_location_id, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_miles, avg(duration_min) AS avg_duration_min,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS origin_share
FROM {{silver_trips}}
GROUP BY pu_location_id, do_location_id
