WITH @@geocode@@,
per_name AS (
  SELECT name_norm, count(*) AS places, min(rank) AS best_rank FROM usable
  GROUP BY name_norm HAVING count(*) >= 2
)
SELECT p.name_norm, p.places, p.best_rank,
       coalesce((SELECT count(*) FROM usable u WHERE u.name_norm = p.name_norm AND u.rank = p.best_rank) > 1,
                false) AS tied,
       c.place_id AS chosen_place_id
FROM per_name p JOIN chosen c ON c.name_norm = p.name_norm
