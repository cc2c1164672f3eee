WITH declared AS (
    SELECT feed, column_name, lower(column_name) AS key,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS feed_type
    FROM (
        SELECT 'yellow' AS feed, * FROM (DESCRIBE SELECT * FROM yellow_tripdata)
        UNION ALL SELECT 'green', * FROM (DESCRIBE SELECT * FROM green_tripdata)
        UNION ALL SELECT 'fhvhv', * FROM (DESCRIBE SELECT * FROM fhvhv_tripdata)
        UNION ALL SELECT 'fhv', * FROM (DESCRIBE SELECT * FROM fhv_tripdata)
    )
    WHERE column_name != 'src_file'
), checked AS (
    SELECT * FROM raw_file_schemas WHERE fields IS NOT NULL AND feed IN (SELECT feed FROM declared)
), entries AS (
    SELECT DISTINCT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT file_id, feed, file_path, unnest(fields, recursive := true) FROM checked)
    WHERE name IS NOT NULL
)
SELECT file_id, feed, file_path, name AS column_name, if(feed_type IS NULL, 'added', 'retyped') AS difference,
       feed_type, data_type AS file_type
FROM entries LEFT JOIN declared USING (feed, key)
WHERE (feed_type = data_type) IS NOT TRUE
UNION ALL
SELECT file_id, feed, file_path, column_name, 'missing', feed_type, NULL
FROM checked JOIN declared USING (feed) ANTI JOIN entries USING (file_id, key)
UNION ALL
SELECT file_id, feed, file_path, NULL, 'unchecked', NULL, NULL
FROM raw_file_schemas ANTI JOIN checked USING (file_id)
