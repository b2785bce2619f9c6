WITH @@weather@@
SELECT strftime(weather_ts, '%Y-%m-%dT%H:%M') AS "Time", temperature AS "Temperature",
       snowfall AS "Snowfall", showers AS "Showers", rain AS "Rain", visibility AS "Visibility",
       precipitation AS "Precipitation", wind_speed_10m AS "Wind_speed_10m"
FROM trip_weather
