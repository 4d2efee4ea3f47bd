-- The fifteen highest non-NULL gap rows of underrated_genres (ties broken on genre).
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
