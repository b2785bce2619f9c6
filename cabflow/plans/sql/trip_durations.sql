WITH @@trips@@
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, duration_us, duration_h
FROM trips
