-- Per genre token: correlation between user review count and the signed user-minus-critic gap.
SELECT genre, count(*) AS n,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT unnest(string_split(genres, ',')) AS genre,
             CAST(user_reviews_count AS DOUBLE) AS x, user_score * 10 - metascore AS y
      FROM game_listings
      WHERE metascore IS NOT NULL AND user_score IS NOT NULL AND NOT isnan(user_score)
        AND user_reviews_count IS NOT NULL AND genres IS NOT NULL)
GROUP BY genre HAVING count(*) >= 20
ORDER BY correlation DESC NULLS LAST, genre ASC NULLS LAST
