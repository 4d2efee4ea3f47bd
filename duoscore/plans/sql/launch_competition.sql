-- Every release next to the others on its platform within 28 days, pair by pair.
WITH releases AS (
  SELECT name, platform, release_date, metascore, user_score FROM game_listings
  WHERE name IS NOT NULL AND platform IS NOT NULL AND release_date IS NOT NULL
    AND metascore IS NOT NULL AND user_score IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY name, platform
    ORDER BY release_date, link NULLS LAST, developer NULLS LAST, publisher NULLS LAST, metascore, user_score
  ) = 1
)
SELECT a.name, a.platform, a.release_date, a.metascore, a.user_score,
  count(b.name) AS num_rivals,
  avg(b.metascore) AS rivals_metascore,
  avg(b.user_score) AS rivals_user_score,
  count(b.name) FILTER (b.metascore > a.metascore) AS better_by_critics,
  count(b.name) FILTER (b.user_score > a.user_score) AS better_by_users
FROM releases a LEFT JOIN releases b
  ON a.platform = b.platform AND a.name <> b.name AND abs(a.release_date - b.release_date) <= 28
GROUP BY ALL
