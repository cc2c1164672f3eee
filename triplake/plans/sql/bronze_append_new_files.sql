WITH runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, feed FROM (SELECT unnest(['yellow', 'green', 'fhvhv', 'fhv']) AS feed)
), files AS (
    SELECT feed, row_count, if(is_closed, 1, 2) AS loaded_by FROM {{raw_files}}
)
SELECT run_no, feed,
       count(*) FILTER (loaded_by = run_no) AS files_added,
       coalesce(sum(row_count) FILTER (loaded_by = run_no), 0)::BIGINT AS rows_added,
       coalesce(sum(row_count) FILTER (loaded_by <= run_no), 0)::BIGINT AS rows_stored
FROM runs LEFT JOIN files USING (feed)
GROUP BY run_no, feed
