WITH counts AS (SELECT pu_location_id, service_type, count(*) AS trips FROM {{silver_trips}} GROUP BY ALL)
SELECT pu_location_id,
       max(if(service_type = 'yellow', trips, 0)) AS yellow_trips,
       max(if(service_type = 'green', trips, 0)) AS green_trips,
       max(if(service_type = 'fhvhv', trips, 0)) AS fhvhv_trips,
       first(service_type ORDER BY trips DESC, service_type) AS leading_service,
       max(trips) / sum(trips) AS leading_share,
       sum(if(service_type = 'fhvhv', 0, trips)) / sum(trips) AS taxi_share
FROM counts
GROUP BY pu_location_id
