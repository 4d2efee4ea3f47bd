-- The fifteen highest non-NULL avg_metascore rows of best_genres_meta (ties broken on genre).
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
