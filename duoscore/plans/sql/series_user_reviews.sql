-- Total user reviews per release year, years with a total only.
SELECT year, user_reviews FROM (
  SELECT CAST(year(release_date) AS INT) AS year, CAST(sum(user_reviews_count) AS BIGINT) AS user_reviews
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE user_reviews IS NOT NULL ORDER BY year
