-- Versions of each re-scraped link: consecutive events that agree in all other columns.
WITH events AS (SELECT DISTINCT ON (scrape_id) * FROM listing_rescrapes),
compared AS (
  SELECT *, lag(scrape_id) OVER w IS NULL OR
    (lag(name) OVER w, lag(developer) OVER w, lag(publisher) OVER w, lag(summary) OVER w, lag(genres) OVER w,
     lag(rating) OVER w, lag(platform) OVER w, lag(release_date) OVER w, lag(metascore) OVER w,
     lag(critic_reviews_count) OVER w, lag(positive_critic_reviews_count) OVER w, lag(mixed_critic_reviews_count) OVER w,
     lag(negative_critic_reviews_count) OVER w, lag(user_score) OVER w, lag(user_reviews_count) OVER w,
     lag(positive_user_reviews_count) OVER w, lag(mixed_user_reviews_count) OVER w, lag(negative_user_reviews_count) OVER w)
    IS DISTINCT FROM
    (name, developer, publisher, summary, genres, rating, platform, release_date, metascore,
     critic_reviews_count, positive_critic_reviews_count, mixed_critic_reviews_count,
     negative_critic_reviews_count, user_score, user_reviews_count,
     positive_user_reviews_count, mixed_user_reviews_count, negative_user_reviews_count) AS starts
  FROM events WINDOW w AS (PARTITION BY link ORDER BY scraped_at, scrape_id)
),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY link ORDER BY scraped_at, scrape_id) AS INT) AS version FROM compared
),
counts AS (SELECT link, version, count(*) AS num_events FROM numbered GROUP BY ALL)
SELECT n.link, n.version, n.scraped_at AS valid_from,
  lead(n.scraped_at) OVER (PARTITION BY n.link ORDER BY n.version) AS valid_to, c.num_events,
  name, developer, publisher, summary, genres, rating, platform, release_date, metascore,
  critic_reviews_count, positive_critic_reviews_count, mixed_critic_reviews_count, negative_critic_reviews_count,
  user_score, user_reviews_count, positive_user_reviews_count, mixed_user_reviews_count, negative_user_reviews_count
FROM numbered n JOIN counts c ON n.link = c.link AND n.version = c.version WHERE starts
