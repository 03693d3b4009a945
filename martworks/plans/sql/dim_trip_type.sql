SELECT CAST(trip_id AS BIGINT) AS trip_id, trip_type
FROM (VALUES (1, 'Street-hail'), (2, 'Dispatch')) AS t(trip_id, trip_type)
