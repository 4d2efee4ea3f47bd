-- The newest event of every fed link by (scraped_at, scrape_id).
SELECT link, scrape_id, timezone('UTC', scraped_at) AS scraped_at, name, developer, publisher, summary, genres, rating,
       platform, release_date, metascore, critic_reviews_count, positive_critic_reviews_count,
       mixed_critic_reviews_count, negative_critic_reviews_count, user_score,
       user_reviews_count, positive_user_reviews_count, mixed_user_reviews_count,
       negative_user_reviews_count
FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, scrape_id DESC) AS rn
      FROM listing_rescrapes)
WHERE rn = 1
