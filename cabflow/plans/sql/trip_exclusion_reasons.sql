WITH @@trips@@,
@@weather@@,
@@zones@@,
complete_weather AS (
  SELECT weather_ts FROM trip_weather
  WHERE temperature IS NOT NULL AND snowfall IS NOT NULL AND showers IS NOT NULL
    AND rain IS NOT NULL AND precipitation IS NOT NULL AND wind_speed_10m IS NOT NULL
),
labelled AS (
  SELECT CASE
    WHEN pz.borough IS NULL THEN 'missing_pickup_borough'
    WHEN dz.borough IS NULL THEN 'missing_dropoff_borough'
    WHEN w.weather_ts IS NULL THEN 'missing_weather'
    WHEN t.speed_mph IS NULL THEN 'no_speed'
    WHEN t.duration_h IS NULL OR t.distance_mi IS NULL OR t.RatecodeID IS NULL
      OR t.congestion_surcharge IS NULL OR isnan(t.congestion_surcharge)
      OR t.PULocationID IS NULL OR t.DOLocationID IS NULL
      OR t.fare_amount IS NULL OR isnan(t.fare_amount) OR t.extra IS NULL OR isnan(t.extra)
      OR t.tolls_amount IS NULL OR isnan(t.tolls_amount)
      OR t."Airport_fee" IS NULL OR isnan(t."Airport_fee")
      OR t.cbd_congestion_fee IS NULL OR isnan(t.cbd_congestion_fee)
      OR t.tpep_pickup_datetime IS NULL OR t.tpep_dropoff_datetime IS NULL THEN 'missing_value'
    ELSE 'kept' END AS reason
  FROM trip_rows t
  LEFT JOIN zones_clean pz ON pz.location_id = t.PULocationID
  LEFT JOIN zones_clean dz ON dz.location_id = t.DOLocationID
  LEFT JOIN complete_weather w ON w.weather_ts = t.pickup_hour_ts
)
SELECT reason, count(*) AS trips FROM labelled GROUP BY reason
