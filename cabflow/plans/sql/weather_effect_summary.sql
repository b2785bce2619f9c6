WITH @@features@@
SELECT CASE WHEN snowfall > 0 THEN 'snow' WHEN precipitation > 0 THEN 'wet' ELSE 'dry' END AS condition,
       count(*) AS trips, avg(duration_h) AS mean_duration_h, avg(speed_mph) AS mean_speed_mph
FROM enriched GROUP BY 1
