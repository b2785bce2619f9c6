SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS trip_count
FROM taxi_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
