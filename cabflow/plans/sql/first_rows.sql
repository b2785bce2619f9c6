SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS trip_id, *
FROM (SELECT * FROM taxi_trips LIMIT 5)
