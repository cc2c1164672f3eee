WITH pickups AS (
    SELECT *, try_cast(nullif(year, '0000') || '-' || month || '-01' AS DATE) AS claimed,
           date_trunc('month', pickup) AS actual
    FROM {{raw_pickups}}
)
SELECT feed, src_file, count(*) AS row_count, count(*) - count(pickup) AS undated_rows,
       if(claimed IS NULL, NULL, count(*) FILTER (actual < claimed)) AS late_rows,
       if(claimed IS NULL, NULL, count(*) FILTER (actual = claimed)) AS on_time_rows,
       if(claimed IS NULL, NULL, count(*) FILTER (actual > claimed)) AS future_rows,
       (claimed - min(pickup::DATE) FILTER (actual < claimed))::INTEGER AS max_days_late
FROM pickups
GROUP BY feed, src_file, claimed
