WITH @@trips@@,
st AS (SELECT avg(duration_h) AS m, stddev_samp(duration_h) AS s FROM trips WHERE duration_h IS NOT NULL)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, duration_h
FROM trips, st
WHERE duration_h IS NOT NULL
  AND (s IS NULL OR s = 0 OR (duration_h >= m - 3 * s AND duration_h <= m + 3 * s))
