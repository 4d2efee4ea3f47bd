-- The eleven chart datasets as one long table, by chart then position.
SELECT chart, position, label, value FROM (
SELECT 0 AS k, 'critic_score' AS chart, CAST(row_number() OVER (ORDER BY year) AS INT) AS position,
       trim(CAST(year AS VARCHAR)) AS label, CAST(avg_metascore AS DOUBLE) AS value
FROM (
SELECT year, avg_metascore FROM (
  SELECT CAST(year(release_date) AS INT) AS year, avg(metascore) AS avg_metascore
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE avg_metascore IS NOT NULL ORDER BY year
)
UNION ALL
SELECT 1 AS k, 'user_score' AS chart, CAST(row_number() OVER (ORDER BY year) AS INT) AS position,
       trim(CAST(year AS VARCHAR)) AS label, CAST(avg_user_score AS DOUBLE) AS value
FROM (
SELECT year, avg_user_score FROM (
  SELECT CAST(year(release_date) AS INT) AS year, avg(user_score) AS avg_user_score
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE avg_user_score IS NOT NULL ORDER BY year
)
UNION ALL
SELECT 2 AS k, 'critic_reviews' AS chart, CAST(row_number() OVER (ORDER BY year) AS INT) AS position,
       trim(CAST(year AS VARCHAR)) AS label, CAST(critic_reviews AS DOUBLE) AS value
FROM (
SELECT year, critic_reviews FROM (
  SELECT CAST(year(release_date) AS INT) AS year, CAST(sum(critic_reviews_count) AS BIGINT) AS critic_reviews
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE critic_reviews IS NOT NULL ORDER BY year
)
UNION ALL
SELECT 3 AS k, 'user_reviews' AS chart, CAST(row_number() OVER (ORDER BY year) AS INT) AS position,
       trim(CAST(year AS VARCHAR)) AS label, CAST(user_reviews AS DOUBLE) AS value
FROM (
SELECT year, user_reviews FROM (
  SELECT CAST(year(release_date) AS INT) AS year, CAST(sum(user_reviews_count) AS BIGINT) AS user_reviews
  FROM game_listings WHERE release_date IS NOT NULL GROUP BY 1
) WHERE user_reviews IS NOT NULL ORDER BY year
)
UNION ALL
SELECT 4 AS k, 'genres_meta' AS chart, CAST(row_number() OVER (ORDER BY avg_metascore DESC, genre ASC NULLS LAST) AS INT) AS position,
       trim(CAST(genre AS VARCHAR)) AS label, CAST(avg_metascore AS DOUBLE) AS value
FROM (
SELECT genre, avg_metascore FROM (
WITH g AS (
SELECT genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE genres IS NOT NULL)
GROUP BY genre
HAVING count(*) >= 20
)
SELECT * FROM g
) WHERE avg_metascore IS NOT NULL
ORDER BY avg_metascore DESC, genre ASC NULLS LAST
LIMIT 15
)
UNION ALL
SELECT 5 AS k, 'genres_user' AS chart, CAST(row_number() OVER (ORDER BY avg_user_score DESC, genre ASC NULLS LAST) AS INT) AS position,
       trim(CAST(genre AS VARCHAR)) AS label, CAST(avg_user_score AS DOUBLE) AS value
FROM (
SELECT genre, avg_user_score FROM (
WITH g AS (
SELECT genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE genres IS NOT NULL)
GROUP BY genre
HAVING count(*) >= 20
)
SELECT * FROM g
) WHERE avg_user_score IS NOT NULL
ORDER BY avg_user_score DESC, genre ASC NULLS LAST
LIMIT 15
)
UNION ALL
SELECT 6 AS k, 'developers_meta' AS chart, CAST(row_number() OVER (ORDER BY avg_metascore DESC, developer ASC NULLS LAST) AS INT) AS position,
       trim(CAST(developer AS VARCHAR)) AS label, CAST(avg_metascore AS DOUBLE) AS value
FROM (
SELECT developer, avg_metascore FROM (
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
SELECT * FROM d
) WHERE avg_metascore IS NOT NULL
ORDER BY avg_metascore DESC, developer ASC NULLS LAST
LIMIT 15
)
UNION ALL
SELECT 7 AS k, 'developers_user' AS chart, CAST(row_number() OVER (ORDER BY avg_user_score DESC, developer ASC NULLS LAST) AS INT) AS position,
       trim(CAST(developer AS VARCHAR)) AS label, CAST(avg_user_score AS DOUBLE) AS value
FROM (
SELECT developer, avg_user_score FROM (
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
SELECT * FROM d
) WHERE avg_user_score IS NOT NULL
ORDER BY avg_user_score DESC, developer ASC NULLS LAST
LIMIT 15
)
UNION ALL
SELECT 8 AS k, 'underrated_genres' AS chart, CAST(row_number() OVER (ORDER BY gap DESC, genre ASC NULLS LAST) AS INT) AS position,
       trim(CAST(genre AS VARCHAR)) AS label, CAST(gap AS DOUBLE) AS value
FROM (
SELECT genre, gap FROM (
WITH g AS (
SELECT genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE genres IS NOT NULL)
GROUP BY genre
HAVING count(*) >= 20
)
SELECT *, avg_user_score * 10 - avg_metascore AS gap
FROM g
) WHERE gap IS NOT NULL
ORDER BY gap DESC, genre ASC NULLS LAST
LIMIT 15
)
UNION ALL
SELECT 9 AS k, 'polarizing_games' AS chart, CAST(row_number() OVER (ORDER BY polarization DESC, game ASC NULLS LAST) AS INT) AS position,
       trim(CAST(game AS VARCHAR)) AS label, CAST(polarization AS DOUBLE) AS value
FROM (
SELECT game, polarization FROM (
SELECT name AS game, p AS positive_user_reviews, n AS negative_user_reviews,
       m AS mixed_user_reviews, p + n + m AS total_user_reviews,
       CAST(p + n AS DOUBLE) / (p + n + m) AS polarization
FROM (SELECT name,
             CAST(sum(positive_user_reviews_count) AS BIGINT) AS p,
             CAST(sum(negative_user_reviews_count) AS BIGINT) AS n,
             CAST(sum(mixed_user_reviews_count) AS BIGINT) AS m
      FROM game_listings GROUP BY name)
WHERE p + n + m >= 30
) WHERE polarization IS NOT NULL
ORDER BY polarization DESC, game ASC NULLS LAST
LIMIT 15
)
UNION ALL
SELECT 10 AS k, 'publisher_discrepancy' AS chart, CAST(row_number() OVER (ORDER BY gap DESC, publisher ASC NULLS LAST) AS INT) AS position,
       trim(CAST(publisher AS VARCHAR)) AS label, CAST(gap AS DOUBLE) AS value
FROM (
SELECT publisher, gap FROM (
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
) WHERE gap IS NOT NULL
ORDER BY gap DESC, publisher ASC NULLS LAST
LIMIT 15
)
)
ORDER BY k, position
