SELECT trip_id,
       (count(*) FILTER (op != 'd') OVER in_log_order)::INTEGER AS version_no,
       lsn,
       changed_at AS valid_from,
       lead(changed_at) OVER in_log_order AS valid_to,
       lead(changed_at) OVER in_log_order IS NULL AS is_current,
       * EXCLUDE (lsn, trip_id, op, changed_at, status)
FROM {{change_feed_decode}}
WHERE status = 'ok'
WINDOW in_log_order AS (PARTITION BY trip_id ORDER BY lsn)
QUALIFY op != 'd'
