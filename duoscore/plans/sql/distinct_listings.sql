-- Exactly repeated rows collapsed, with the number of copies.
SELECT link, name, developer, publisher, summary, genres, rating, platform, release_date,
       metascore, critic_reviews_count, positive_critic_reviews_count,
       mixed_critic_reviews_count, negative_critic_reviews_count, user_score,
       user_reviews_count, positive_user_reviews_count, mixed_user_reviews_count,
       negative_user_reviews_count, count(*) AS num_copies
FROM game_listings
GROUP BY ALL
