WITH @@features@@
SELECT f.pu_location_id, f.do_borough, count(*) AS trips, avg(f.duration_h) AS mean_duration_h,
       avg(f.fare_amount) AS mean_fare
FROM full_features f
WHERE f.pu_location_id IN (SELECT location_id FROM zones_clean
                           WHERE service_zone IN ('Airports', 'Airfield'))
GROUP BY f.pu_location_id, f.do_borough
