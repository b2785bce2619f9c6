WITH @@features@@,
vals AS (
  SELECT DISTINCT 'pu_borough' AS column_name, pu_borough AS value FROM basic
  UNION ALL
  SELECT DISTINCT 'do_borough', do_borough FROM basic
)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM vals
