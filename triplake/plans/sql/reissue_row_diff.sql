WITH earlier AS (
    SELECT * FROM yellow_tripdata WHERE src_file IN (SELECT src_file FROM yellow_reissued)
), fates AS (
    SELECT *, 'unchanged' AS fate FROM (SELECT * FROM earlier INTERSECT ALL SELECT * FROM yellow_reissued)
    UNION ALL SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM yellow_reissued)
    UNION ALL SELECT *, 'added' FROM (SELECT * FROM yellow_reissued EXCEPT ALL SELECT * FROM earlier)
)
SELECT src_file, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       count(*) FILTER (fate = 'unchanged') AS rows_unchanged,
       count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added
FROM fates
GROUP BY ALL
