WITH yellow_tripdata AS {{yellow_after_reissue}}
SELECT * FROM {{gold_daily_revenue_by_zone}}
