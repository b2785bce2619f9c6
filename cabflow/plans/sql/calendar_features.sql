SELECT tpep_pickup_datetime AS pickup_ts,
  hour(tpep_pickup_datetime)::FLOAT AS pickup_hour, minute(tpep_pickup_datetime)::FLOAT AS pickup_minute,
  month(tpep_pickup_datetime)::FLOAT AS pickup_month, day(tpep_pickup_datetime)::FLOAT AS pickup_day,
  (hour(tpep_pickup_datetime) * 60 + minute(tpep_pickup_datetime))::FLOAT AS pickup_minutes_after_midnight,
  hour(tpep_dropoff_datetime)::FLOAT AS dropoff_hour, minute(tpep_dropoff_datetime)::FLOAT AS dropoff_minute,
  month(tpep_dropoff_datetime)::FLOAT AS dropoff_month, day(tpep_dropoff_datetime)::FLOAT AS dropoff_day,
  (hour(tpep_dropoff_datetime) * 60 + minute(tpep_dropoff_datetime))::FLOAT AS dropoff_minutes_after_midnight
FROM taxi_trips
