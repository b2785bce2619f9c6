zones_clean AS (
  SELECT LocationID AS location_id,
    CASE WHEN Borough IN ('N/A', '') THEN NULL ELSE Borough END AS borough,
    CASE WHEN Zone IN ('N/A', '') THEN NULL ELSE Zone END AS zone,
    CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
  FROM taxi_zones
),
alias_names AS (
  SELECT NTA, min(OpenStreetMap) AS place_name FROM zone_aliases GROUP BY NTA
)
