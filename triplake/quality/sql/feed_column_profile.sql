-- Every cell as text. A double's text identifies it, once zero and NaN have lost their signs.
-- Each table gets one row of nulls that isn't counted, so that an empty table still shows its columns.
WITH cells AS (
    SELECT 'yellow' AS feed, * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR, src_file] AS "\0"
        FROM (FROM yellow_tripdata UNION ALL BY NAME SELECT NULL AS src_file)) ON COLUMNS(*))
    UNION ALL SELECT 'green', * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR, src_file] AS "\0"
        FROM (FROM green_tripdata UNION ALL BY NAME SELECT NULL AS src_file)) ON COLUMNS(*))
    UNION ALL SELECT 'fhvhv', * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR, src_file] AS "\0"
        FROM (FROM fhvhv_tripdata UNION ALL BY NAME SELECT NULL AS src_file)) ON COLUMNS(*))
    UNION ALL SELECT 'fhv', * FROM (UNPIVOT (
        SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR, src_file] AS "\0"
        FROM (FROM fhv_tripdata UNION ALL BY NAME SELECT NULL AS src_file)) ON COLUMNS(*))
), typed AS (
    SELECT feed, name AS column_name, value[3] AS src_file,
           if(value[1] = 'DOUBLE' AND value[2] IN ('-0.0', '-nan'), value[2][2:], value[2]) AS spelled,
           if(value[1] IN ('BIGINT', 'DOUBLE'), try_cast(value[2] AS DOUBLE), NULL) AS number
    FROM cells
    WHERE name != 'src_file'
)
SELECT feed, column_name, count(src_file) AS row_count, count(src_file) - count(spelled) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count, count(DISTINCT spelled) AS distinct_count,
       min(number) FILTER (NOT isnan(number)) AS min_value, max(number) FILTER (NOT isnan(number)) AS max_value
FROM typed
GROUP BY ALL
