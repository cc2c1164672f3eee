WITH rides AS (
    SELECT *, shared_request_flag IS NOT DISTINCT FROM 'Y' AS offers
    FROM {{conformed_trips}}
    WHERE reason IS NULL AND isfinite(base_passenger_fare) AND base_passenger_fare > 0
)
SELECT hvfhs_license_num, pickup_date[:7] AS pickup_month, count(*) AS trips,
       count(*) FILTER (offers) AS requested, count(*) FILTER (offers AND shared_match_flag = 'Y') AS matched,
       sum(fare_amount) FILTER (offers) / nullif(sum(trip_distance) FILTER (offers), 0) AS shared_fare_per_mile,
       sum(fare_amount) FILTER (NOT offers) / nullif(sum(trip_distance) FILTER (NOT offers), 0) AS solo_fare_per_mile,
       matched / nullif(requested, 0) AS match_rate
FROM rides
GROUP BY 1, 2
