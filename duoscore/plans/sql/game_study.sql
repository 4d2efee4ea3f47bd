-- Row counts of the nine study results.
SELECT '1_scores_over_time' AS result, count(*) AS num_rows FROM (
SELECT CAST(year(release_date) AS INT) AS year,
       avg(metascore) AS avg_metascore,
       avg(user_score) AS avg_user_score
FROM game_listings
WHERE release_date IS NOT NULL
GROUP BY 1
ORDER BY 1
)
UNION ALL
SELECT '2_best_genres_meta' AS result, count(*) AS num_rows FROM (
WITH g AS (
SELECT genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE genres IS NOT NULL)
GROUP BY genre
HAVING count(*) >= 20
)
SELECT * FROM g ORDER BY avg_metascore DESC NULLS LAST, genre ASC NULLS LAST
)
UNION ALL
SELECT '2_best_genres_user' AS result, count(*) AS num_rows FROM (
WITH g AS (
SELECT genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE genres IS NOT NULL)
GROUP BY genre
HAVING count(*) >= 20
)
SELECT * FROM g ORDER BY avg_user_score DESC NULLS LAST, genre ASC NULLS LAST
)
UNION ALL
SELECT '3_top_developers_meta' AS result, count(*) AS num_rows FROM (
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
SELECT * FROM d ORDER BY avg_metascore DESC NULLS LAST, developer ASC NULLS LAST
)
UNION ALL
SELECT '3_top_developers_user' AS result, count(*) AS num_rows FROM (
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
SELECT * FROM d ORDER BY avg_user_score DESC NULLS LAST, developer ASC NULLS LAST
)
UNION ALL
SELECT '4_reviews_per_year' AS result, count(*) AS num_rows FROM (
SELECT CAST(year(release_date) AS INT) AS year,
       CAST(sum(user_reviews_count) AS BIGINT) AS user_reviews,
       CAST(sum(critic_reviews_count) AS BIGINT) AS critic_reviews
FROM game_listings
WHERE release_date IS NOT NULL
GROUP BY 1
ORDER BY 1
)
UNION ALL
SELECT '5_underrated_genres' AS result, count(*) AS num_rows FROM (
WITH g AS (
SELECT genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE genres IS NOT NULL)
GROUP BY genre
HAVING count(*) >= 20
)
SELECT *, avg_user_score * 10 - avg_metascore AS gap
FROM g ORDER BY gap DESC NULLS LAST, genre ASC NULLS LAST
)
UNION ALL
SELECT '6_polarizing_games' AS result, count(*) AS num_rows FROM (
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
)
UNION ALL
SELECT '7_publisher_discrepancy' AS result, count(*) AS num_rows FROM (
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
)
