-- Summed critic and user sentiment buckets per release year.
SELECT CAST(year(release_date) AS INT) AS year,
       CAST(sum(positive_critic_reviews_count) AS BIGINT) AS critic_positive,
       CAST(sum(mixed_critic_reviews_count) AS BIGINT) AS critic_mixed,
       CAST(sum(negative_critic_reviews_count) AS BIGINT) AS critic_negative,
       CAST(sum(positive_user_reviews_count) AS BIGINT) AS user_positive,
       CAST(sum(mixed_user_reviews_count) AS BIGINT) AS user_mixed,
       CAST(sum(negative_user_reviews_count) AS BIGINT) AS user_negative
FROM game_listings WHERE release_date IS NOT NULL
GROUP BY 1 ORDER BY 1
