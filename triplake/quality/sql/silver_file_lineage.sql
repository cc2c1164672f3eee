SELECT pickup_date, service_type, src_file, count(*) AS trips, sum(total_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_date, service_type) AS partition_share
FROM {{conformed_trips}}
WHERE reason IS NULL
GROUP BY pickup_date, service_type, src_file
