WITH messages AS (
    SELECT DISTINCT lsn, trip_id, op, changed_at, if(json_valid(payload), payload, NULL) AS payload FROM trip_changes
), rated AS (
    SELECT *,
           CASE WHEN op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
                WHEN op != 'd' AND json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
                ELSE 'ok'
           END AS status,
           if(status = 'ok' AND op != 'd', payload, NULL) AS trip
    FROM messages
), fields AS (
    -- As JSON text, so that a quoted number keeps its quotes and fails the cast.
    SELECT *, json_extract(trip, ['pickup_datetime', 'dropoff_datetime', 'pu_location_id', 'do_location_id',
                                  'trip_distance', 'fare_amount', 'tip_amount', 'total_amount'])::VARCHAR[] AS field
    FROM rated
)
SELECT lsn, trip_id, op, changed_at, status,
       if(length(field[1]) = 21, try_strptime(field[1], '"%Y-%m-%dT%H:%M:%S"'), NULL) AS pickup_datetime,
       if(length(field[2]) = 21, try_strptime(field[2], '"%Y-%m-%dT%H:%M:%S"'), NULL) AS dropoff_datetime,
       if(regexp_full_match(field[3], '-?[0-9]+'), try_cast(field[3] AS INTEGER), NULL) AS pu_location_id,
       if(regexp_full_match(field[4], '-?[0-9]+'), try_cast(field[4] AS INTEGER), NULL) AS do_location_id,
       try_cast(field[5] AS DOUBLE) AS trip_distance,
       try_cast(field[6] AS DOUBLE) AS fare_amount,
       try_cast(field[7] AS DOUBLE) AS tip_amount,
       try_cast(field[8] AS DOUBLE) AS total_amount,
       if(json_type(trip, 'service_type') = 'VARCHAR', json_extract_string(trip, 'service_type'), NULL)
           AS service_type
FROM fields
