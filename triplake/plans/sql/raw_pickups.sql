-- Every raw row's feed, file and pickup time, with the year and month in the file's name.
SELECT *,
       nullif(regexp_extract(src_file, '_([0-9]{4})-([0-9]{2})\.parquet$', 1), '') AS year,
       nullif(regexp_extract(src_file, '_([0-9]{4})-([0-9]{2})\.parquet$', 2), '') AS month
FROM (
    SELECT 'yellow' AS feed, src_file, tpep_pickup_datetime AS pickup FROM yellow_tripdata
    UNION ALL SELECT 'green', src_file, lpep_pickup_datetime FROM green_tripdata
    UNION ALL SELECT 'fhvhv', src_file, pickup_datetime FROM fhvhv_tripdata
    UNION ALL SELECT 'fhv', src_file, pickup_datetime FROM fhv_tripdata
)
