WITH @@trips@@,
@@weather@@,
@@zones@@,
joined AS (
  SELECT t.*, pz.borough AS pu_borough, dz.borough AS do_borough,
         w.temperature, w.snowfall, w.showers, w.rain, w.precipitation, w.wind_speed_10m
  FROM trip_rows t
  JOIN zones_clean pz ON t.PULocationID = pz.location_id
  JOIN zones_clean dz ON t.DOLocationID = dz.location_id
  JOIN trip_weather w ON w.weather_ts = t.pickup_hour_ts
  WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-02-01'
),
enriched AS (
  SELECT duration_h, distance_mi, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         fare_amount, congestion_surcharge, tpep_pickup_datetime AS pickup_ts
  FROM joined
  WHERE duration_h IS NOT NULL AND distance_mi IS NOT NULL AND RatecodeID IS NOT NULL
    AND congestion_surcharge IS NOT NULL AND pu_borough IS NOT NULL AND do_borough IS NOT NULL
    AND speed_mph IS NOT NULL AND temperature IS NOT NULL AND snowfall IS NOT NULL
    AND showers IS NOT NULL AND rain IS NOT NULL AND precipitation IS NOT NULL
    AND wind_speed_10m IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL
    AND tolls_amount IS NOT NULL AND Airport_fee IS NOT NULL AND cbd_congestion_fee IS NOT NULL
),
after_fare AS (SELECT * FROM enriched WHERE fare_amount >= 0),
sigma AS (SELECT avg(duration_h) AS m, stddev_samp(duration_h) AS s FROM after_fare),
kept AS (
  SELECT after_fare.* FROM after_fare, sigma
  WHERE (s IS NULL OR s = 0 OR (duration_h >= m - 3 * s AND duration_h <= m + 3 * s))
    AND duration_h >= 0 AND congestion_surcharge >= 0
)
SELECT DATE '2026-01-01' AS feature_month, duration_h, distance_mi, pu_location_id, do_location_id,
       fare_amount, day(pickup_ts)::FLOAT AS pickup_day,
       (hour(pickup_ts) * 60 + minute(pickup_ts))::FLOAT AS pickup_minutes_after_midnight
FROM kept
