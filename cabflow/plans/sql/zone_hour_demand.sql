WITH @@trips@@,
@@weather@@,
demand AS (
  SELECT PULocationID AS pu_location_id, pickup_hour_ts, count(*) AS pickups,
         avg(distance_mi) AS mean_distance_mi
  FROM trips GROUP BY 1, 2
)
SELECT d.pu_location_id, d.pickup_hour_ts, d.pickups, d.mean_distance_mi, w.temperature,
       w.precipitation
FROM demand d LEFT JOIN trip_weather w ON w.weather_ts = d.pickup_hour_ts
