-- Per genre token: summed user sentiment buckets and the share of non-mixed reviews (total >= 30).
SELECT genre, p AS positive_user_reviews, n AS negative_user_reviews,
       m AS mixed_user_reviews, p + n + m AS total_user_reviews,
       CAST(p + n AS DOUBLE) / (p + n + m) AS polarization
FROM (SELECT genre,
             CAST(sum(positive_user_reviews_count) AS BIGINT) AS p,
             CAST(sum(negative_user_reviews_count) AS BIGINT) AS n,
             CAST(sum(mixed_user_reviews_count) AS BIGINT) AS m
      FROM (SELECT unnest(string_split(genres, ',')) AS genre, positive_user_reviews_count,
                   negative_user_reviews_count, mixed_user_reviews_count
            FROM game_listings WHERE genres IS NOT NULL)
      GROUP BY genre)
WHERE p + n + m >= 30
ORDER BY polarization DESC NULLS LAST, genre ASC NULLS LAST
