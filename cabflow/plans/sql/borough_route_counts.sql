WITH @@zones@@
SELECT p.borough AS pu_borough, d.borough AS do_borough, count(*) AS trip_count
FROM taxi_trips t
LEFT JOIN zones_clean p ON p.location_id = t.PULocationID
LEFT JOIN zones_clean d ON d.location_id = t.DOLocationID
GROUP BY 1, 2
