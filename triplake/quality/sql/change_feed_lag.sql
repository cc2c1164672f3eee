WITH deliveries AS (
    SELECT strftime(changed_at, '%Y-%m-%d') AS change_date, row_number() OVER (PARTITION BY lsn) = 1 AS is_first,
           (epoch_us(published_at) - epoch_us(changed_at)) / 1e6 AS lag_sec
    FROM trip_changes
)
SELECT change_date, count(*) FILTER (is_first) AS changes, count(*) FILTER (NOT is_first) AS redeliveries,
       count(*) FILTER (is_first AND lag_sec > 60) AS late_changes,
       avg(lag_sec) FILTER (is_first) AS avg_lag_sec, max(lag_sec) AS max_lag_sec
FROM deliveries
GROUP BY ALL
