-- Per genre token: correlation of critic and user scores over fully scored listings (n >= 20).
SELECT genre, count(*) AS n,
       CASE WHEN var_pop(metascore) > 0 AND var_pop(user_score) > 0
            THEN corr(metascore, user_score) END AS correlation
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings
      WHERE metascore IS NOT NULL AND user_score IS NOT NULL AND NOT isnan(user_score)
        AND genres IS NOT NULL)
GROUP BY genre HAVING count(*) >= 20
ORDER BY correlation ASC NULLS LAST, genre ASC NULLS LAST
