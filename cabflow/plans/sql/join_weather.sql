WITH @@trips@@,
@@weather@@
SELECT t.tpep_pickup_datetime AS pickup_ts, t.pickup_hour_ts AS weather_ts, w.temperature,
       w.snowfall, w.showers, w.rain, w.visibility, w.precipitation, w.wind_speed_10m
FROM trips t LEFT JOIN trip_weather w ON w.weather_ts = t.pickup_hour_ts
