WITH @@features@@
SELECT * FROM full_features
