WITH banded AS (
    SELECT service_type, date_trunc('month', pickup_datetime) AS month_start, trip_distance,
           list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20] IF edge <= trip_distance]) AS band
    FROM {{silver_trips}}
), grid AS (
    SELECT *, unnest([0, 1, 2, 5, 10, 20]) AS band
    FROM (SELECT service_type, month_start, count(*) AS trips FROM banded GROUP BY ALL)
), shares AS (
    SELECT service_type, month_start, band, trips, (count(trip_distance) + 0.5e0) / (trips + 3) AS share
    FROM grid LEFT JOIN banded USING (service_type, month_start, band)
    GROUP BY service_type, month_start, band, trips
)
SELECT later.service_type, strftime(later.month_start, '%Y-%m') AS pickup_month, later.trips,
       earlier.trips AS previous_trips,
       sum((later.share - earlier.share) * ln(later.share / earlier.share)) AS stability_index
FROM shares AS later
JOIN shares AS earlier
  ON earlier.service_type = later.service_type
 AND earlier.band = later.band
 AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
GROUP BY ALL
