-- One row per scored title and developer token.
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
SELECT name, unnest(string_split(developer, ',')) AS developer, publisher, metascore, user_score
FROM t WHERE developer IS NOT NULL
