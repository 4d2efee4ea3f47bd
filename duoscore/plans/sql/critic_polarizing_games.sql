-- Per title: summed critic sentiment buckets and the share of non-mixed reviews (total >= 30).
SELECT name AS game, p AS positive_critic_reviews, n AS negative_critic_reviews,
       m AS mixed_critic_reviews, p + n + m AS total_critic_reviews,
       CAST(p + n AS DOUBLE) / (p + n + m) AS polarization
FROM (SELECT name,
             CAST(sum(positive_critic_reviews_count) AS BIGINT) AS p,
             CAST(sum(negative_critic_reviews_count) AS BIGINT) AS n,
             CAST(sum(mixed_critic_reviews_count) AS BIGINT) AS m
      FROM game_listings GROUP BY name)
WHERE p + n + m >= 30
ORDER BY polarization DESC NULLS LAST, game ASC NULLS LAST
