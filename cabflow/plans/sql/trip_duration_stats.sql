SELECT count(*) AS n, avg(us) AS mean_us, stddev_samp(us) AS std_us
FROM (SELECT epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM taxi_trips
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL)
