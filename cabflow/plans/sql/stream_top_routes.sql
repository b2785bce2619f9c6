WITH c AS (
  SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS trip_count
  FROM taxi_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY trip_count DESC, pu_location_id, do_location_id)::INTEGER AS rank,
       pu_location_id, do_location_id, pu_location_id || ' - ' || do_location_id AS route, trip_count
FROM c ORDER BY rank LIMIT 10
