WITH @@features@@,
old_rows AS (SELECT 'old' AS side, * FROM full_features),
new_hours AS (
  SELECT *, epoch_us(tpep_pickup_datetime) // 3600000000 AS hour_no,
         epoch_us(tpep_pickup_datetime) % 3600000000 AS past
  FROM new_trips
),
new_rows AS (
  SELECT 'new' AS side, n.trip_distance AS distance_mi, n.RatecodeID AS ratecode_id, n.congestion_surcharge,
         n.PULocationID AS pu_location_id, pz.borough AS pu_borough,
         n.DOLocationID AS do_location_id, dz.borough AS do_borough,
         w.temperature, w.snowfall, w.showers, w.rain, w.precipitation, w.wind_speed_10m,
         month(n.tpep_pickup_datetime) AS pickup_month, day(n.tpep_pickup_datetime) AS pickup_day,
         hour(n.tpep_pickup_datetime) * 60 + minute(n.tpep_pickup_datetime) AS pickup_minutes_after_midnight
  FROM new_hours n
  LEFT JOIN zones_clean pz ON n.PULocationID = pz.location_id
  LEFT JOIN zones_clean dz ON n.DOLocationID = dz.location_id
  LEFT JOIN trip_weather w ON w.weather_ts = make_timestamp((hour_no + CASE
    WHEN past > 1800000000 OR (past = 1800000000 AND hour_no % 2 = 1) THEN 1 ELSE 0 END) * 3600000000)
),
both_sides AS (SELECT * FROM old_rows UNION ALL BY NAME SELECT * FROM new_rows),
codes AS (
  UNPIVOT (SELECT side, ratecode_id::DOUBLE::VARCHAR AS ratecode_id, pu_location_id::VARCHAR AS pu_location_id,
                  do_location_id::VARCHAR AS do_location_id, pu_borough, do_borough FROM both_sides)
  ON ratecode_id, pu_location_id, do_location_id, pu_borough, do_borough INTO NAME feature VALUE v
),
numbers AS (
  SELECT * FROM (
    UNPIVOT (SELECT side, distance_mi::DOUBLE AS distance_mi, congestion_surcharge::DOUBLE AS congestion_surcharge,
                    temperature::DOUBLE AS temperature, snowfall::DOUBLE AS snowfall, showers::DOUBLE AS showers,
                    rain::DOUBLE AS rain, precipitation::DOUBLE AS precipitation,
                    wind_speed_10m::DOUBLE AS wind_speed_10m, pickup_month::DOUBLE AS pickup_month,
                    pickup_day::DOUBLE AS pickup_day,
                    pickup_minutes_after_midnight::DOUBLE AS pickup_minutes_after_midnight FROM both_sides)
    ON COLUMNS(* EXCLUDE side) INTO NAME feature VALUE v)
  WHERE NOT isnan(v)
),
code_shares AS (
  SELECT feature, v, count(*) FILTER (side = 'old') AS o, count(*) FILTER (side = 'new') AS n,
         sum(o) OVER (PARTITION BY feature) AS os, sum(n) OVER (PARTITION BY feature) AS ns
  FROM codes WHERE v <> 'nan' GROUP BY feature, v
),
number_shares AS (
  SELECT feature, v, count(*) FILTER (side = 'old') AS o, count(*) FILTER (side = 'new') AS n,
         sum(o) OVER (PARTITION BY feature) AS os, sum(n) OVER (PARTITION BY feature) AS ns,
         sum(o) OVER (PARTITION BY feature ORDER BY v) AS o_upto,
         sum(n) OVER (PARTITION BY feature ORDER BY v) AS n_upto
  FROM numbers GROUP BY feature, v
),
old_range AS (SELECT feature, min(v) AS least, max(v) AS most FROM numbers WHERE side = 'old' GROUP BY feature),
found AS (
  SELECT feature, any_value(ns) AS present, sum(CASE WHEN o = 0 THEN n ELSE 0 END) / any_value(ns) AS unseen_share,
         sum(abs(o / os - n / ns)) / 2 AS shift
  FROM code_shares GROUP BY feature
  UNION ALL
  SELECT feature, any_value(ns), sum(CASE WHEN v < least OR v > most THEN n ELSE 0 END) / any_value(ns),
         max(abs(o_upto / os - n_upto / ns))
  FROM number_shares JOIN old_range USING (feature) GROUP BY feature
)
SELECT feature, 1 - present / (SELECT count(*) FROM new_trips) AS missing_share, unseen_share, shift FROM found
