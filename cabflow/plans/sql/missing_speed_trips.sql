WITH @@trips@@
SELECT tpep_pickup_datetime AS pickup_ts, distance_mi, duration_h,
  CASE WHEN duration_h = 0 THEN 'zero_duration'
       WHEN distance_mi IS NULL OR duration_h IS NULL THEN 'missing_input'
       WHEN rounded_speed = 0 THEN 'zero_speed'
       ELSE 'infinite' END AS reason
FROM trip_rows WHERE speed_mph IS NULL
