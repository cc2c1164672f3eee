WITH raw_rows AS (
    SELECT 'yellow' AS feed, * FROM yellow_tripdata
    UNION ALL BY NAME SELECT 'green' AS feed, * FROM green_tripdata
    UNION ALL BY NAME SELECT 'fhvhv' AS feed, * FROM fhvhv_tripdata
    UNION ALL BY NAME SELECT 'fhv' AS feed, * FROM fhv_tripdata
), contents AS (
    SELECT feed, src_file, struct_pack(*COLUMNS(* EXCLUDE (src_file))) AS content,
           try_cast(regexp_extract(src_file, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS DATE) AS claimed
    FROM raw_rows
), traced AS (
    SELECT feed, src_file, first_value(src_file) OVER delivery AS origin, row_number() OVER delivery AS copy
    FROM contents
    WINDOW delivery AS (PARTITION BY content ORDER BY if(year(claimed) > 0, claimed, NULL) NULLS LAST, src_file)
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY feed, src_file, origin) AS from_origin FROM traced
)
SELECT feed, src_file, count(*) AS row_count, count(*) FILTER (copy = 1) AS new_rows,
       count(*) FILTER (copy > 1 AND origin = src_file) AS repeated_rows,
       count(*) FILTER (origin != src_file) AS resent_rows,
       first(origin ORDER BY from_origin DESC, origin) FILTER (origin != src_file) AS mostly_from
FROM weighed
GROUP BY feed, src_file
