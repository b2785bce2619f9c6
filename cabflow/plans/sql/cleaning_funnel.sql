WITH @@features@@
SELECT 1 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM taxi_trips) AS row_count
UNION ALL SELECT 2, 'basic_features', (SELECT count(*) FROM basic)
UNION ALL SELECT 3, 'enriched', (SELECT count(*) FROM enriched)
UNION ALL SELECT 4, 'after_fare_rule', (SELECT count(*) FROM after_fare)
UNION ALL SELECT 5, 'after_sigma_rule', (SELECT count(*) FROM after_sigma)
UNION ALL SELECT 6, 'after_duration_rule', (SELECT count(*) FROM after_duration)
UNION ALL SELECT 7, 'after_surcharge_rule', (SELECT count(*) FROM after_surcharge)
