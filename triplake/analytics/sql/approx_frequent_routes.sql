SELECT pu_location_id, do_location_id, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM {{silver_trips}}
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id
QUALIFY estimated_trips * 500 >= all_trips
