WITH @@trips@@,
@@weather@@,
hours AS (
  SELECT pickup_hour_ts AS weather_ts, count(*) AS trips FROM trips
  WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT h.weather_ts, h.trips,
  CASE WHEN w.weather_ts IS NULL THEN 'no_row' ELSE 'incomplete' END AS reason
FROM hours h LEFT JOIN trip_weather w ON w.weather_ts = h.weather_ts
WHERE w.weather_ts IS NULL OR w.temperature IS NULL OR w.snowfall IS NULL OR w.showers IS NULL
   OR w.rain IS NULL OR w.precipitation IS NULL OR w.wind_speed_10m IS NULL
