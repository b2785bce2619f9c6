SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount, copies FROM (
  SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL
) WHERE copies >= 2
