WITH @@edges@@,
@@geocode@@,
graph_nodes AS (
  SELECT DISTINCT g.region, g.node_id, n.lat, n.lon
  FROM (SELECT region, u AS node_id FROM edges UNION SELECT region, v FROM edges) g
  JOIN nodes n ON n.region = g.region AND n.node_id = g.node_id
),
candidates AS (
  SELECT p.request_id, p."end", g.node_id,
    (2 * 6371009.0) * asin(sqrt(
      pow(sin((radians(g.lat) - radians(p.lat)) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(g.lat))
        * pow(sin((radians(g.lon) - radians(p.lon)) / 2), 2))) AS distance_m
  FROM geocoded p JOIN graph_nodes g ON g.region = p.region
  WHERE p.lat IS NOT NULL
)
SELECT request_id, "end", node_id, distance_m FROM candidates
QUALIFY row_number() OVER (PARTITION BY request_id, "end" ORDER BY distance_m, node_id) = 1
