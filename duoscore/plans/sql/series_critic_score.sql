-- Yearly mean critic score, years with a critic mean only.
SELECT year, avg_metascore FROM (
  SELECT CAST(year(release_date) AS INT) AS year, avg(metascore) AS avg_metascore
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE avg_metascore IS NOT NULL ORDER BY year
