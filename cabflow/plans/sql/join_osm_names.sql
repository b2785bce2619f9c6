WITH @@zones@@,
names AS (
  SELECT z.LocationID AS location_id, a.place_name FROM taxi_zones z JOIN alias_names a ON a.NTA = z.Zone
)
SELECT t.tpep_pickup_datetime AS pickup_ts, t.tpep_dropoff_datetime AS dropoff_ts,
       t.PULocationID AS pu_location_id, t.DOLocationID AS do_location_id,
       p.place_name AS pu_place, d.place_name AS do_place
FROM taxi_trips t
JOIN names p ON p.location_id = t.PULocationID
JOIN names d ON d.location_id = t.DOLocationID
