WITH pickups AS {{raw_pickups}}, expected AS (
    SELECT feed, unnest(generate_series(claimed, last_day(claimed), INTERVAL 1 DAY))::DATE AS on_date
    FROM (SELECT DISTINCT feed, try_cast(nullif(year, '0000') || '-' || month || '-01' AS DATE) AS claimed FROM pickups)
), days AS (
    SELECT expected.feed, on_date, count(pickup) AS row_count
    FROM expected LEFT JOIN pickups ON pickups.feed = expected.feed AND pickup::DATE = on_date
    GROUP BY ALL
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_count / 2 THEN 'low' ELSE 'ok' END AS status
FROM (
    SELECT feed, on_date::VARCHAR AS pickup_date, row_count,
           quantile_disc(row_count, 0.5) OVER (PARTITION BY feed, isodow(on_date)) AS usual_count
    FROM days
)
