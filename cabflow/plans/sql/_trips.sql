trips AS (
  SELECT *,
    epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS duration_us,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0 AS duration_h,
    CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS distance_mi,
    make_timestamp((
      (epoch_us(tpep_pickup_datetime) - epoch_us(tpep_pickup_datetime) % 3600000000) // 3600000000
      + CASE WHEN epoch_us(tpep_pickup_datetime) % 3600000000 > 1800000000
               OR (epoch_us(tpep_pickup_datetime) % 3600000000 = 1800000000
                   AND ((epoch_us(tpep_pickup_datetime) - epoch_us(tpep_pickup_datetime) % 3600000000)
                        // 3600000000) % 2 = 1)
             THEN 1 ELSE 0 END) * 3600000000) AS pickup_hour_ts,
    make_timestamp((
      (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_dropoff_datetime) % 3600000000) // 3600000000
      + CASE WHEN epoch_us(tpep_dropoff_datetime) % 3600000000 > 1800000000
               OR (epoch_us(tpep_dropoff_datetime) % 3600000000 = 1800000000
                   AND ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_dropoff_datetime) % 3600000000)
                        // 3600000000) % 2 = 1)
             THEN 1 ELSE 0 END) * 3600000000) AS dropoff_hour_ts
  FROM taxi_trips
),
trip_speeds AS (
  SELECT *,
    CASE WHEN duration_h = 0 OR duration_h IS NULL OR distance_mi IS NULL THEN NULL
         ELSE round_even(distance_mi / duration_h * 100, 0) / 100 END AS rounded_speed
  FROM trips
),
trip_rows AS (
  SELECT *,
    CASE WHEN rounded_speed = 0 OR isinf(rounded_speed) OR isnan(rounded_speed) THEN NULL
         ELSE rounded_speed END AS speed_mph
  FROM trip_speeds
)
