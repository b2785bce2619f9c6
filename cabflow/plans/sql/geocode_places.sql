WITH @@geocode@@
SELECT request_id, "end", place_id, lat, lon FROM geocoded
