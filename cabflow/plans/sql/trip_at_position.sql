SELECT CAST(0 AS BIGINT) AS trip_id, * FROM (SELECT * FROM taxi_trips LIMIT 1)
