-- Per developer token over scored titles: score spreads and the share of titles users rate higher.
WITH t AS (
  SELECT name, developer, publisher, metascore, user_score
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name
      ORDER BY release_date ASC NULLS LAST, link ASC NULLS LAST, developer ASC NULLS LAST,
               publisher ASC NULLS LAST, metascore ASC NULLS LAST, user_score ASC NULLS LAST
    ) AS rn
    FROM game_listings
    WHERE metascore IS NOT NULL AND user_score IS NOT NULL
  ) WHERE rn = 1
)
SELECT developer, count(*) AS num_games, stddev_pop(metascore) AS metascore_stddev,
       stddev_pop(user_score) AS user_score_stddev,
       avg(CASE WHEN user_score * 10 > metascore THEN 1.0 ELSE 0.0 END) AS share_users_higher
FROM (SELECT unnest(string_split(developer, ',')) AS developer, metascore, user_score
      FROM t WHERE developer IS NOT NULL)
GROUP BY developer HAVING count(*) >= 3
ORDER BY share_users_higher DESC NULLS LAST, developer ASC NULLS LAST
