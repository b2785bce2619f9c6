WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
    count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
    count(*) FILTER (WHERE extra IS NULL) AS missing_extra,
    count(*) FILTER (WHERE extra < 0) AS negative_extra
  FROM taxi_trips
)
SELECT 'negative_fare' AS predicate, negative_fare AS true_count, total - negative_fare AS false_count FROM c
UNION ALL SELECT 'negative_duration', negative_duration, total - negative_duration FROM c
UNION ALL SELECT 'missing_extra', missing_extra, total - missing_extra FROM c
UNION ALL SELECT 'negative_extra', negative_extra, total - negative_extra FROM c
