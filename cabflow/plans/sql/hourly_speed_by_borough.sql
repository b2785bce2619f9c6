WITH @@features@@
SELECT pu_borough, pickup_hour, count(*) AS trips, avg(speed_mph) AS mean_speed_mph,
       avg(duration_h) AS mean_duration_h
FROM basic GROUP BY pu_borough, pickup_hour
