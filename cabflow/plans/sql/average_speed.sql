WITH @@trips@@
SELECT tpep_pickup_datetime AS pickup_ts, distance_mi, duration_h, speed_mph FROM trip_rows
