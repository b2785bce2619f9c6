nodes AS (SELECT DISTINCT region, node_id, lat, lon FROM road_nodes),
drivable AS (
  SELECT * FROM road_ways
  WHERE coalesce(highway, '') NOT IN ('footway', 'cycleway', 'service') AND NOT coalesce(access = 'private', false)
),
positions AS (
  SELECT region, way_id, oneway, node_ids, unnest(range(1, len(node_ids))) AS i FROM drivable
),
segments AS (
  SELECT region, way_id, oneway, node_ids[i] AS a, node_ids[i + 1] AS b FROM positions
  WHERE node_ids[i] <> node_ids[i + 1]
),
located AS (
  SELECT s.region, s.way_id, s.oneway, s.a, s.b,
    (2 * 6371009.0) * asin(sqrt(
      pow(sin((radians(nb.lat) - radians(na.lat)) / 2), 2)
      + cos(radians(na.lat)) * cos(radians(nb.lat))
        * pow(sin((radians(nb.lon) - radians(na.lon)) / 2), 2))) AS length_m
  FROM segments s
  JOIN nodes na ON na.region = s.region AND na.node_id = s.a
  JOIN nodes nb ON nb.region = s.region AND nb.node_id = s.b
),
edges AS (
  SELECT region, way_id, a AS u, b AS v, length_m FROM located
  WHERE coalesce(oneway, '') NOT IN ('-1')
  UNION ALL
  SELECT region, way_id, b AS u, a AS v, length_m FROM located
  WHERE coalesce(oneway, '') NOT IN ('yes', 'true', '1')
)
