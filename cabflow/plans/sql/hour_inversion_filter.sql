WITH @@trips@@
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, pickup_hour_ts, dropoff_hour_ts
FROM trips WHERE hour(pickup_hour_ts) <= hour(dropoff_hour_ts)
