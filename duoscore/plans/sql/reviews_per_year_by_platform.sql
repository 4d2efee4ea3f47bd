-- Summed stated review totals per (release year, platform).
SELECT CAST(year(release_date) AS INT) AS year, platform,
       CAST(sum(user_reviews_count) AS BIGINT) AS user_reviews,
       CAST(sum(critic_reviews_count) AS BIGINT) AS critic_reviews
FROM game_listings WHERE release_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST
