-- Total critic reviews per release year, years with a total only.
SELECT year, critic_reviews FROM (
  SELECT CAST(year(release_date) AS INT) AS year, CAST(sum(critic_reviews_count) AS BIGINT) AS critic_reviews
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE critic_reviews IS NOT NULL ORDER BY year
