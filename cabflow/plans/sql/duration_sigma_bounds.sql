WITH @@features@@
SELECT n AS n_before, m AS mean_h, s AS std_h, m - 3 * s AS lower_h, m + 3 * s AS upper_h,
       (SELECT count(*) FROM after_sigma) AS n_kept
FROM sigma
