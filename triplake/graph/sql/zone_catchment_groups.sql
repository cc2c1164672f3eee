WITH RECURSIVE flows AS (
    SELECT pu_location_id AS origin, do_location_id AS destination, count(*) AS trips
    FROM {{silver_trips}}
    WHERE pu_location_id != do_location_id
    GROUP BY ALL
), favourites AS (
    SELECT origin AS location_id, first(destination ORDER BY trips DESC, destination) AS top_destination
    FROM flows
    GROUP BY origin
), links (here, there) AS (
    SELECT location_id, top_destination FROM favourites UNION SELECT top_destination, location_id FROM favourites
), connected (location_id, other) AS (
    SELECT zone, zone FROM (SELECT DISTINCT unnest([origin, destination]) AS zone FROM flows)
    UNION
    SELECT location_id, there FROM connected JOIN links ON here = other
)
SELECT location_id, top_destination, min(other) AS catchment_id, count(*) AS catchment_size
FROM connected LEFT JOIN favourites USING (location_id)
GROUP BY ALL
