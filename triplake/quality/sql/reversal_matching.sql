-- The nth reversal of a trip is paired with its nth opposite charge.
WITH numbered AS (
    SELECT service_type AS feed, pickup_date, total_amount,
           (service_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID)::VARCHAR AS trip,
           row_number() OVER (PARTITION BY trip, total_amount) AS copy_no
    FROM {{conformed_trips}}
    WHERE service_type != 'fhvhv' AND isfinite(total_amount)
)
SELECT reversal.feed, reversal.pickup_date, count(*) AS reversals, count(charge.trip) AS "matched",
       count(*) - count(charge.trip) AS unmatched, coalesce(sum(charge.total_amount), 0) AS voided_amount
FROM numbered AS reversal
LEFT JOIN numbered AS charge
  ON charge.trip = reversal.trip AND charge.total_amount = -reversal.total_amount AND charge.copy_no = reversal.copy_no
WHERE reversal.total_amount < 0
GROUP BY ALL
