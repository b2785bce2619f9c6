WITH @@trips@@
SELECT tpep_pickup_datetime AS pickup_ts, pickup_hour_ts FROM trips
