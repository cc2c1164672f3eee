WITH published AS (
    SELECT * FROM {{yellow_after_reissue}}
), editions AS (
    SELECT *, 1 AS side FROM published UNION ALL BY NAME SELECT *, -1 AS side FROM yellow_tripdata
), differing AS (
    SELECT * EXCLUDE (src_file, side), regexp_extract(src_file, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS label
    FROM editions
    GROUP BY ALL
    HAVING sum(side) != 0
), counted AS (
    SELECT feed, year, month, true AS is_raw FROM (WITH yellow_tripdata AS (FROM published) FROM {{raw_pickups}})
    UNION ALL
    SELECT feed, year, month, false FROM {{raw_pickups}}
)
SELECT feed, year, month, count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS bronze_rows,
       feed = 'yellow' AND bool_or(is_raw) AND concat_ws('-', year, month) IN (SELECT label FROM differing) AS is_stale
FROM counted
GROUP BY feed, year, month
