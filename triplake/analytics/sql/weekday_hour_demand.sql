WITH silver AS (
    SELECT *, isodow(pickup_datetime)::INTEGER AS weekday FROM {{silver_trips}}
), grid AS (
    SELECT *, unnest(range(24))::INTEGER AS pickup_hour
    FROM (SELECT service_type, weekday, count(DISTINCT pickup_date) AS active_days FROM silver GROUP BY ALL)
)
SELECT service_type, weekday, pickup_hour, count(pickup_date) AS trips, active_days,
       count(pickup_date) / active_days AS avg_trips
FROM grid LEFT JOIN silver USING (service_type, weekday, pickup_hour)
GROUP BY service_type, weekday, pickup_hour, active_days
