-- The underrated-genres result as it reads back from CSV: text trimmed, empty text NULL.
WITH g AS (
SELECT genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE genres IS NOT NULL)
GROUP BY genre
HAVING count(*) >= 20
)
SELECT CASE WHEN trim(genre) = '' THEN NULL ELSE trim(genre) END AS genre,
       avg_metascore, avg_user_score, num_games, avg_user_score * 10 - avg_metascore AS gap
FROM g
