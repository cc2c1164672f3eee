SELECT pickup_date, pu_location_id, service_type, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_miles, avg(duration_min) AS avg_duration_min,
       CASE WHEN bool_and(is_closed) THEN 'unchanged' WHEN bool_or(is_closed) THEN 'updated' ELSE 'inserted' END
           AS merge_action
FROM {{conformed_trips}} AS trip
JOIN {{raw_files}} AS file ON file.feed = trip.service_type AND file.src_file = trip.src_file
WHERE reason IS NULL
GROUP BY ALL
