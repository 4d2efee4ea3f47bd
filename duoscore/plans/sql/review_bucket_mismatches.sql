-- Listing sides whose stated total differs from the sum of the three buckets.
SELECT link, name, 'critic' AS side,
       CAST(critic_reviews_count AS BIGINT) AS stated_total,
       CAST(positive_critic_reviews_count + mixed_critic_reviews_count
            + negative_critic_reviews_count AS BIGINT) AS bucket_sum,
       CAST(critic_reviews_count - (positive_critic_reviews_count + mixed_critic_reviews_count
            + negative_critic_reviews_count) AS BIGINT) AS difference
FROM game_listings
WHERE critic_reviews_count <> positive_critic_reviews_count + mixed_critic_reviews_count
                              + negative_critic_reviews_count
UNION ALL
SELECT link, name, 'user' AS side,
       CAST(user_reviews_count AS BIGINT),
       CAST(positive_user_reviews_count + mixed_user_reviews_count
            + negative_user_reviews_count AS BIGINT),
       CAST(user_reviews_count - (positive_user_reviews_count + mixed_user_reviews_count
            + negative_user_reviews_count) AS BIGINT)
FROM game_listings
WHERE user_reviews_count <> positive_user_reviews_count + mixed_user_reviews_count
                            + negative_user_reviews_count
