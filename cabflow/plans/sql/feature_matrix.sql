WITH @@features@@,
pu_codes AS (
  SELECT value, (row_number() OVER (ORDER BY value) - 1) AS code
  FROM (SELECT DISTINCT pu_borough AS value FROM full_features)
),
do_codes AS (
  SELECT value, (row_number() OVER (ORDER BY value) - 1) AS code
  FROM (SELECT DISTINCT do_borough AS value FROM full_features)
)
SELECT f.duration_h AS label,
  [f.distance_mi, f.ratecode_id::DOUBLE, f.congestion_surcharge, f.pu_location_id::DOUBLE,
   p.code::DOUBLE, f.do_location_id::DOUBLE, d.code::DOUBLE, f.speed_mph, f.temperature,
   f.snowfall, f.showers, f.rain, f.precipitation, f.wind_speed_10m, f.fare_amount, f.extra,
   f.tolls_amount, f.airport_fee, f.cbd_congestion_fee, f.pickup_month::DOUBLE,
   f.pickup_day::DOUBLE, f.pickup_minutes_after_midnight::DOUBLE, f.dropoff_month::DOUBLE,
   f.dropoff_day::DOUBLE, f.dropoff_minutes_after_midnight::DOUBLE] AS features
FROM full_features f
JOIN pu_codes p ON p.value = f.pu_borough
JOIN do_codes d ON d.value = f.do_borough
