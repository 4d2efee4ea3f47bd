-- Yearly mean user score, years with a user mean only.
SELECT year, avg_user_score FROM (
  SELECT CAST(year(release_date) AS INT) AS year, avg(user_score) AS avg_user_score
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE avg_user_score IS NOT NULL ORDER BY year
