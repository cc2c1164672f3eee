SELECT pickup_date, service_type, count(*) AS trips, sum(total_amount) AS revenue,
       count(*) FILTER (NOT is_closed) AS trips_added
FROM {{conformed_trips}} AS trip
JOIN {{raw_files}} AS file ON file.feed = trip.service_type AND file.src_file = trip.src_file
WHERE reason IS NULL
GROUP BY ALL
