SELECT tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, congestion_surcharge, PULocationID
FROM taxi_trips
WHERE NOT coalesce(fare_amount < 0, false)
  AND NOT coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false)
  AND NOT coalesce(congestion_surcharge < 0, false)
