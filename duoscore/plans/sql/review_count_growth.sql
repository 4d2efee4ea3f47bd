-- Per fed link: user reviews gained from the first to the last snapshot with a user review count.
WITH e AS (
  SELECT DISTINCT scrape_id, scraped_at, link, user_reviews_count FROM listing_rescrapes
  WHERE user_reviews_count IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY scraped_at, scrape_id) AS a,
            row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, scrape_id DESC) AS z,
            count(*) OVER (PARTITION BY link) AS k
  FROM e
)
SELECT f.link, timezone('UTC', f.scraped_at) AS first_scraped_at, timezone('UTC', l.scraped_at) AS last_scraped_at,
       CAST(f.user_reviews_count AS BIGINT) AS first_user_reviews,
       CAST(l.user_reviews_count AS BIGINT) AS last_user_reviews,
       f.k AS num_snapshots,
       CAST(l.user_reviews_count - f.user_reviews_count AS BIGINT) AS growth
FROM r f JOIN r l ON f.link = l.link AND f.a = 1 AND l.z = 1
WHERE f.k >= 2
