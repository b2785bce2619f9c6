WITH @@zones@@
SELECT t.tpep_pickup_datetime AS pickup_ts, t.PULocationID AS pu_location_id,
       p.borough AS pu_borough, p.zone AS pu_zone, p.service_zone AS pu_service_zone,
       t.DOLocationID AS do_location_id, d.borough AS do_borough, d.zone AS do_zone,
       d.service_zone AS do_service_zone
FROM taxi_trips t
LEFT JOIN zones_clean p ON p.location_id = t.PULocationID
LEFT JOIN zones_clean d ON d.location_id = t.DOLocationID
