WITH @@trips@@
SELECT PULocationID AS pu_location_id, pickup_hour_ts, count(*) AS pickups FROM trips GROUP BY 1, 2
