SELECT * FROM {{silver_trips}}
UNION ALL
SELECT pickup_datetime, dropOff_datetime, try_cast(PUlocationID AS INTEGER), try_cast(DOlocationID AS INTEGER),
       NULL, 0, 0, 0, 'fhv',
       (epoch(date_trunc('second', dropOff_datetime)) - epoch(date_trunc('second', pickup_datetime))) / 60 AS minutes,
       strftime(pickup_datetime, '%Y-%m-%d'), hour(pickup_datetime)::INTEGER
FROM fhv_tripdata
WHERE dropOff_datetime >= pickup_datetime AND minutes <= 600
