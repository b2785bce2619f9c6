SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(total_amount) AS total_amount_sum,
       count(*) FILTER (WHERE fare_amount < 0) AS refunds,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance
FROM taxi_trips GROUP BY 1
