WITH @@features@@,
n AS (SELECT count(*) AS n FROM full_features)
SELECT 'train' AS split, CAST(floor(0.8 * n) AS BIGINT) AS row_count FROM n
UNION ALL
SELECT 'test', n - CAST(floor(0.8 * n) AS BIGINT) FROM n
