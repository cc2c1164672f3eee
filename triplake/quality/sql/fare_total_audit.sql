WITH gaps AS (
    SELECT feed, VendorID AS vendor_id,
           total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                                    congestion_surcharge, Airport_fee, ehail_fee]) AS gap
    FROM (SELECT *, 'yellow' AS feed FROM yellow_tripdata
          UNION ALL BY NAME SELECT *, 'green' AS feed FROM green_tripdata)
)
SELECT feed, vendor_id, count(*) AS rows_checked, count(*) FILTER (gap > 0.005) AS rows_over,
       count(*) FILTER (gap < -0.005) AS rows_under, sum(if(abs(gap) > 0.005, abs(gap), 0)) AS absolute_gap
FROM gaps
WHERE isfinite(gap)
GROUP BY ALL
