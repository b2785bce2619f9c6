SELECT 'zone' AS side, Zone AS name, count(*)::INTEGER AS zone_rows
FROM taxi_zones WHERE Zone NOT IN (SELECT NTA FROM zone_aliases) GROUP BY Zone
UNION ALL
SELECT DISTINCT 'alias', NTA, 0 FROM zone_aliases WHERE NTA NOT IN (SELECT Zone FROM taxi_zones)
