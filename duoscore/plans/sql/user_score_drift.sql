-- Per fed link: user score at its first and last snapshot with a numeric user score.
WITH e AS (
  SELECT DISTINCT scrape_id, scraped_at, link, user_score FROM listing_rescrapes
  WHERE user_score IS NOT NULL AND NOT isnan(user_score)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY scraped_at, scrape_id) AS a,
            row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, scrape_id DESC) AS z,
            count(*) OVER (PARTITION BY link) AS k
  FROM e
)
SELECT f.link, timezone('UTC', f.scraped_at) AS first_scraped_at, timezone('UTC', l.scraped_at) AS last_scraped_at,
       f.user_score AS first_user_score, l.user_score AS last_user_score,
       f.k AS num_snapshots, l.user_score - f.user_score AS drift
FROM r f JOIN r l ON f.link = l.link AND f.a = 1 AND l.z = 1
WHERE f.k >= 2
