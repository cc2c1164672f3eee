WITH normalised AS (
    SELECT pickup_datetime, PUlocationID,
           nullif(translate(trim(COLUMNS(['dispatching_base_num', 'Affiliated_base_number']), ' '),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS "\0"
    FROM fhv_tripdata
    WHERE pickup_datetime IS NOT NULL
)
SELECT dispatching_base_num AS base_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       count(DISTINCT pickup_datetime::DATE) AS active_days, count(PUlocationID) AS located_trips,
       count(*) FILTER (dispatching_base_num != Affiliated_base_number) AS borrowed_trips
FROM normalised
GROUP BY ALL
