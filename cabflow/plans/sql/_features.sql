@@trips@@,
@@weather@@,
@@zones@@,
joined AS (
  SELECT t.*, pz.borough AS pu_borough, dz.borough AS do_borough,
         w.temperature, w.snowfall, w.showers, w.rain, w.precipitation, w.wind_speed_10m
  FROM trip_rows t
  LEFT JOIN zones_clean pz ON t.PULocationID = pz.location_id
  LEFT JOIN zones_clean dz ON t.DOLocationID = dz.location_id
  LEFT JOIN trip_weather w ON w.weather_ts = t.pickup_hour_ts
),
basic AS (
  SELECT duration_h, distance_mi, RatecodeID AS ratecode_id, congestion_surcharge,
         PULocationID AS pu_location_id, pu_borough, DOLocationID AS do_location_id, do_borough,
         speed_mph, temperature, snowfall, showers, rain, precipitation, wind_speed_10m,
         hour(pickup_hour_ts)::INTEGER AS pickup_hour, hour(tpep_dropoff_datetime)::INTEGER AS dropoff_hour
  FROM joined
  WHERE duration_h IS NOT NULL AND distance_mi IS NOT NULL AND RatecodeID IS NOT NULL
    AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
    AND PULocationID IS NOT NULL AND pu_borough IS NOT NULL
    AND DOLocationID IS NOT NULL AND do_borough IS NOT NULL AND speed_mph IS NOT NULL
    AND temperature IS NOT NULL AND snowfall IS NOT NULL AND showers IS NOT NULL AND rain IS NOT NULL
    AND precipitation IS NOT NULL AND wind_speed_10m IS NOT NULL
),
enriched AS (
  SELECT duration_h, distance_mi, RatecodeID AS ratecode_id, congestion_surcharge,
         PULocationID AS pu_location_id, pu_borough, DOLocationID AS do_location_id, do_borough,
         speed_mph, temperature, snowfall, showers, rain, precipitation, wind_speed_10m,
         fare_amount, extra, tolls_amount, Airport_fee AS airport_fee, cbd_congestion_fee,
         tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts
  FROM joined
  WHERE duration_h IS NOT NULL AND distance_mi IS NOT NULL AND RatecodeID IS NOT NULL
    AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
    AND PULocationID IS NOT NULL AND pu_borough IS NOT NULL
    AND DOLocationID IS NOT NULL AND do_borough IS NOT NULL AND speed_mph IS NOT NULL
    AND temperature IS NOT NULL AND snowfall IS NOT NULL AND showers IS NOT NULL AND rain IS NOT NULL
    AND precipitation IS NOT NULL AND wind_speed_10m IS NOT NULL
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND extra IS NOT NULL AND NOT isnan(extra)
    AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
    AND Airport_fee IS NOT NULL AND NOT isnan(Airport_fee)
    AND cbd_congestion_fee IS NOT NULL AND NOT isnan(cbd_congestion_fee)
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
),
after_fare AS (SELECT * FROM enriched WHERE NOT coalesce(fare_amount < 0, false)),
sigma AS (
  SELECT count(duration_h) AS n, avg(duration_h) AS m, stddev_samp(duration_h) AS s FROM after_fare
),
after_sigma AS (
  SELECT after_fare.* FROM after_fare, sigma
  WHERE duration_h IS NOT NULL
    AND (s IS NULL OR s = 0 OR (duration_h >= m - 3 * s AND duration_h <= m + 3 * s))
),
after_duration AS (SELECT * FROM after_sigma WHERE NOT coalesce(duration_h < 0, false)),
after_surcharge AS (SELECT * FROM after_duration WHERE NOT coalesce(congestion_surcharge < 0, false)),
full_features AS (
  SELECT duration_h, distance_mi, ratecode_id, congestion_surcharge, pu_location_id, pu_borough,
         do_location_id, do_borough, speed_mph, temperature, snowfall, showers, rain, precipitation,
         wind_speed_10m, fare_amount, extra, tolls_amount, airport_fee, cbd_congestion_fee,
         month(pickup_ts)::FLOAT AS pickup_month, day(pickup_ts)::FLOAT AS pickup_day,
         (hour(pickup_ts) * 60 + minute(pickup_ts))::FLOAT AS pickup_minutes_after_midnight,
         month(dropoff_ts)::FLOAT AS dropoff_month, day(dropoff_ts)::FLOAT AS dropoff_day,
         (hour(dropoff_ts) * 60 + minute(dropoff_ts))::FLOAT AS dropoff_minutes_after_midnight
  FROM after_surcharge
)
