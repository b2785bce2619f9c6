WITH v AS (
  SELECT CASE WHEN congestion_surcharge = 0 THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge
  FROM taxi_trips WHERE congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
),
c AS (SELECT congestion_surcharge, count(*) AS trip_count FROM v GROUP BY 1)
SELECT congestion_surcharge, trip_count,
       row_number() OVER (ORDER BY trip_count DESC, congestion_surcharge)::INTEGER AS position
FROM c
