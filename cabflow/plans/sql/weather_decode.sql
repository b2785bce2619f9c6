WITH @@weather@@
SELECT response_id, city, fetched_at, weather_ts, temperature_2m, snowfall, showers, rain,
       visibility, precipitation, wind_speed_10m
FROM decoded
WHERE CAST(weather_ts AS DATE) BETWEEN CAST(start_date AS DATE) AND CAST(end_date AS DATE)
