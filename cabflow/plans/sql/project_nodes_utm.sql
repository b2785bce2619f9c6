WITH nodes AS (SELECT DISTINCT region, node_id, lat, lon FROM road_nodes),
zones AS (
  SELECT region, CAST(floor((avg(lon) + 180.0) / 6.0) + 1 AS INTEGER) AS utm_zone,
         CASE WHEN avg(lat) >= 0 THEN 'N' ELSE 'S' END AS hemisphere
  FROM nodes GROUP BY region
),
ellipsoid AS (
  SELECT n, 2 * sqrt(n) / (1 + n) AS e,
    6378137.0 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64 + n ^ 6 / 256) AS big_a,
    n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 - 127 * n ^ 5 / 288 + 7891 * n ^ 6 / 37800 AS a1,
    13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 + 281 * n ^ 5 / 630 - 1983433 * n ^ 6 / 1935360 AS a2,
    61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 + 15061 * n ^ 5 / 26880 + 167603 * n ^ 6 / 181440 AS a3,
    49561 * n ^ 4 / 161280 - 179 * n ^ 5 / 168 + 6601661 * n ^ 6 / 7257600 AS a4,
    34729 * n ^ 5 / 80640 - 3418889 * n ^ 6 / 1995840 AS a5,
    212378941 * n ^ 6 / 319334400 AS a6
  FROM (SELECT (1 / 298.257223563) / (2 - 1 / 298.257223563) AS n)
),
conformal AS (
  SELECT p.region, p.node_id, z.utm_zone, z.hemisphere, radians(p.lon - (z.utm_zone * 6.0 - 183.0)) AS lam,
    sinh(atanh(sin(radians(p.lat))) - e * atanh(e * sin(radians(p.lat)))) AS t
  FROM nodes p JOIN zones z USING (region), ellipsoid
),
plane AS (
  SELECT c.*, atan2(t, cos(lam)) AS xi, atanh(sin(lam) / sqrt(1 + t * t)) AS eta FROM conformal c
)
SELECT region, node_id, utm_zone, hemisphere,
  500000.0 + 0.9996 * big_a * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
    + a3 * cos(6 * xi) * sinh(6 * eta) + a4 * cos(8 * xi) * sinh(8 * eta)
    + a5 * cos(10 * xi) * sinh(10 * eta) + a6 * cos(12 * xi) * sinh(12 * eta)) AS easting_m,
  CASE WHEN hemisphere = 'N' THEN 0.0 ELSE 10000000.0 END
  + 0.9996 * big_a * (xi + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
    + a3 * sin(6 * xi) * cosh(6 * eta) + a4 * sin(8 * xi) * cosh(8 * eta)
    + a5 * sin(10 * xi) * cosh(10 * eta) + a6 * sin(12 * xi) * cosh(12 * eta)) AS northing_m
FROM plane, ellipsoid
