SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS distance_mi,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-02-01'
