-- The polarizing-games result as it reads back from Parquet.
SELECT name AS game, p AS positive_user_reviews, n AS negative_user_reviews,
       m AS mixed_user_reviews, p + n + m AS total_user_reviews,
       CAST(p + n AS DOUBLE) / (p + n + m) AS polarization
FROM (SELECT name,
             CAST(sum(positive_user_reviews_count) AS BIGINT) AS p,
             CAST(sum(negative_user_reviews_count) AS BIGINT) AS n,
             CAST(sum(mixed_user_reviews_count) AS BIGINT) AS m
      FROM game_listings GROUP BY name)
WHERE p + n + m >= 30
ORDER BY polarization DESC NULLS LAST, game ASC NULLS LAST
