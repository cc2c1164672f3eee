-- Every raw file, and whether its month is known and before the latest of its feed.
SELECT feed, src_file, year, month, count(*) AS row_count,
       coalesce(year || month < max(year || month) OVER (PARTITION BY feed), false) AS is_closed
FROM {{raw_pickups}}
GROUP BY feed, src_file, year, month
