-- Events whose critic or user score differs from the link's previous event.
WITH e AS (
  SELECT DISTINCT scrape_id, scraped_at, link, metascore, user_score FROM listing_rescrapes
), p AS (
  SELECT *, lag(metascore) OVER w AS old_metascore, lag(user_score) OVER w AS old_user_score,
         row_number() OVER w AS n
  FROM e WINDOW w AS (PARTITION BY link ORDER BY scraped_at, scrape_id)
)
SELECT link, scrape_id, timezone('UTC', scraped_at) AS scraped_at, old_metascore, metascore AS new_metascore,
       old_user_score, user_score AS new_user_score
FROM p
WHERE n > 1 AND (old_metascore IS DISTINCT FROM metascore OR old_user_score IS DISTINCT FROM user_score)
