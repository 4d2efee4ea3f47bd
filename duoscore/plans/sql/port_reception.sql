-- Later releases of a title by platform, compared with those on its earliest date.
WITH releases AS (
  SELECT DISTINCT ON (name, platform) name, platform, release_date, metascore, user_score FROM game_listings
  WHERE name IS NOT NULL AND platform IS NOT NULL AND release_date IS NOT NULL AND metascore IS NOT NULL AND user_score IS NOT NULL
  ORDER BY name, platform, release_date, link, developer NULLS LAST, publisher NULLS LAST, metascore, user_score
),
firsts AS (SELECT name, min(release_date) AS first_date FROM releases GROUP BY name),
originals AS (
  SELECT r.name, f.first_date, avg(metascore) AS meta, avg(user_score) AS users
  FROM releases r JOIN firsts f ON r.name = f.name AND r.release_date = f.first_date GROUP BY ALL
)
SELECT platform, count(*) AS num_ports, avg(metascore) AS avg_metascore, avg(meta) AS original_metascore,
  avg(user_score) AS avg_user_score, avg(users) AS original_user_score, avg(release_date - first_date) AS avg_delay_days
FROM releases r JOIN originals o ON r.name = o.name AND r.release_date > o.first_date GROUP BY platform
