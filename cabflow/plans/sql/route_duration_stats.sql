WITH @@features@@
SELECT pu_location_id, do_location_id, count(*) AS trips, favg(duration_h) AS mean_duration_h,
       stddev_samp(duration_h) AS std_duration_h, favg(distance_mi) AS mean_distance_mi
FROM full_features GROUP BY pu_location_id, do_location_id
