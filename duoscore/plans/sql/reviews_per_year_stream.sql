-- Yearly review totals over the newest snapshot of every fed link.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, scrape_id DESC) AS rn
                 FROM listing_rescrapes) WHERE rn = 1
)
SELECT CAST(year(release_date) AS INT) AS year,
       CAST(sum(user_reviews_count) AS BIGINT) AS user_reviews,
       CAST(sum(critic_reviews_count) AS BIGINT) AS critic_reviews
FROM cur WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1
