WITH nid AS (SELECT DISTINCT region, node_id FROM road_nodes),
refs AS (SELECT region, unnest(node_ids) AS node_id FROM road_ways),
used AS (SELECT DISTINCT region, node_id FROM refs),
regions AS (SELECT region FROM road_ways UNION SELECT region FROM road_nodes),
w AS (
  SELECT region, count(*) AS ways,
         count(*) FILTER (WHERE len(list_distinct(node_ids)) < 2) AS short_ways,
         count(*) FILTER (WHERE oneway IS NOT NULL
                          AND oneway NOT IN ('yes', 'no', '-1', 'true', '1', 'false', '0', 'reverse'))
           AS odd_oneway
  FROM road_ways GROUP BY region
),
dang AS (
  SELECT r.region, count(*) AS dangling_refs FROM refs r
  ANTI JOIN nid n ON n.region = r.region AND n.node_id = r.node_id GROUP BY r.region
),
rep AS (
  SELECT region, count(*) - count(DISTINCT node_id) AS repeated_node_rows FROM road_nodes GROUP BY region
),
unused AS (
  SELECT n.region, count(*) AS unused_nodes FROM nid n
  ANTI JOIN used u ON u.region = n.region AND u.node_id = n.node_id GROUP BY n.region
)
SELECT g.region, coalesce(ways, 0) AS ways, coalesce(dangling_refs, 0) AS dangling_refs,
       coalesce(short_ways, 0) AS short_ways, coalesce(odd_oneway, 0) AS odd_oneway,
       coalesce(repeated_node_rows, 0) AS repeated_node_rows, coalesce(unused_nodes, 0) AS unused_nodes
FROM regions g
LEFT JOIN w USING (region) LEFT JOIN dang USING (region) LEFT JOIN rep USING (region)
LEFT JOIN unused USING (region)
