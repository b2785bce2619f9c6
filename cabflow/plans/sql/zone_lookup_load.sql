WITH @@zones@@
SELECT z.location_id, z.borough, z.zone, z.service_zone, a.place_name
FROM zones_clean z LEFT JOIN alias_names a ON a.NTA = z.zone
