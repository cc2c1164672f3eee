SELECT service_type, list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20] IF edge <= trip_distance]) AS band_start,
       count(*) AS trips, avg(fare_amount) AS avg_fare, avg(duration_min) AS avg_duration_min,
       sum(fare_amount) / nullif(sum(trip_distance), 0) AS fare_per_mile
FROM {{silver_trips}}
WHERE isfinite(fare_amount) AND fare_amount > 0
GROUP BY 1, 2
