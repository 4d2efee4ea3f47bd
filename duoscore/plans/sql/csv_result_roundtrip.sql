-- The critic-ranked developer result as it reads back from CSV: text trimmed, empty text NULL.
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
), d AS (
  SELECT token AS developer, avg(metascore) AS avg_metascore,
         avg(user_score) AS avg_user_score, count(*) AS num_games
  FROM (SELECT unnest(string_split(developer, ',')) AS token, metascore, user_score
        FROM t WHERE developer IS NOT NULL)
  GROUP BY token
  HAVING count(*) >= 3
)
SELECT CASE WHEN trim(developer) = '' THEN NULL ELSE trim(developer) END AS developer,
       avg_metascore, avg_user_score, num_games FROM d
