WITH @@features@@
SELECT * FROM enriched
