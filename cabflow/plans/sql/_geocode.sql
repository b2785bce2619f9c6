usable AS (
  SELECT place_id, lat, lon, rank,
         lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS name_norm
  FROM place_names WHERE lat IS NOT NULL AND lon IS NOT NULL
),
chosen AS (
  SELECT name_norm, place_id, lat, lon FROM usable
  QUALIFY row_number() OVER (PARTITION BY name_norm ORDER BY rank NULLS LAST, place_id) = 1
),
request_ends AS (
  SELECT request_id, region, 'origin' AS "end", origin AS address FROM route_requests
  UNION ALL
  SELECT request_id, region, 'destination' AS "end", destination AS address FROM route_requests
),
geocoded AS (
  SELECT e.request_id, e.region, e."end", c.place_id, c.lat, c.lon
  FROM request_ends e
  LEFT JOIN chosen c ON c.name_norm = lower(trim(regexp_replace(e.address, '\s+', ' ', 'g')))
)
