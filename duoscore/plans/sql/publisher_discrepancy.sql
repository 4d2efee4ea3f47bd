-- Per publisher over one scored listing per title: both means and their unsigned gap.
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
SELECT publisher, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       abs(avg(metascore) - avg(user_score) * 10) AS gap
FROM t WHERE publisher IS NOT NULL
GROUP BY publisher
ORDER BY gap DESC NULLS LAST, publisher ASC NULLS LAST
