WITH c AS (
  SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS est_count
  FROM taxi_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM c WHERE est_count >= 0.005 * (SELECT sum(est_count) FROM c)
