-- Every fed link replaced by its newest snapshot; other links keep their distinct base rows.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, scrape_id DESC) AS rn
                 FROM listing_rescrapes) WHERE rn = 1
)
SELECT DISTINCT link, name, developer, publisher, summary, genres, rating, platform, release_date,
       metascore, critic_reviews_count, positive_critic_reviews_count, mixed_critic_reviews_count,
       negative_critic_reviews_count, user_score, user_reviews_count, positive_user_reviews_count,
       mixed_user_reviews_count, negative_user_reviews_count, CAST(NULL AS TIMESTAMP) AS last_scraped_at
FROM game_listings WHERE link NOT IN (SELECT link FROM cur)
UNION ALL
SELECT link, name, developer, publisher, summary, genres, rating, platform, release_date,
       metascore, critic_reviews_count, positive_critic_reviews_count, mixed_critic_reviews_count,
       negative_critic_reviews_count, user_score, user_reviews_count, positive_user_reviews_count,
       mixed_user_reviews_count, negative_user_reviews_count, timezone('UTC', scraped_at) AS last_scraped_at
FROM cur
