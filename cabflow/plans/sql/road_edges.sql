WITH @@edges@@
SELECT region, way_id, u, v, length_m FROM edges
