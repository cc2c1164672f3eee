WITH rides AS (
    SELECT pickup_date, [base_passenger_fare, tips, tolls, sales_tax, congestion_surcharge] AS terms,
           list_count(terms) < 5 AS incomplete, coalesce(list_sum(terms), 0) AS known
    FROM {{conformed_trips}}
    WHERE reason IS NULL AND service_type = 'fhvhv'
)
SELECT pickup_date, count(*) AS trips, count(*) FILTER (incomplete) AS incomplete_trips,
       sum(if(incomplete, 0, known)) AS reported_revenue, sum(if(incomplete, known, 0)) AS lost_revenue,
       sum(known) AS full_revenue
FROM rides
GROUP BY ALL
