-- Sum of stated user and critic review totals per release year.
SELECT CAST(year(release_date) AS INT) AS year,
       CAST(sum(user_reviews_count) AS BIGINT) AS user_reviews,
       CAST(sum(critic_reviews_count) AS BIGINT) AS critic_reviews
FROM game_listings
WHERE release_date IS NOT NULL
GROUP BY 1
ORDER BY 1
