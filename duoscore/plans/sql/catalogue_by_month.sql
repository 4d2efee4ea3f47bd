-- The newest event of each link before the end of each month, and the totals over them.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(scraped_at)), date_trunc('month', max(scraped_at)), INTERVAL 1 MONTH)) AS start
  FROM listing_rescrapes
),
states AS (
  SELECT m.start, arg_max(r, (r.scraped_at, r.scrape_id)) AS r
  FROM months m JOIN listing_rescrapes r ON r.scraped_at < m.start + INTERVAL 1 MONTH GROUP BY m.start, r.link
)
SELECT CAST(start AS DATE) AS month, count(*) AS num_links, avg(r.metascore) AS avg_metascore, avg(r.user_score) AS avg_user_score,
  CAST(sum(r.user_reviews_count) AS BIGINT) AS user_reviews, CAST(sum(r.critic_reviews_count) AS BIGINT) AS critic_reviews
FROM states GROUP BY start ORDER BY start
