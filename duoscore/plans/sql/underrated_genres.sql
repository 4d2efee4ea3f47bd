-- Genre profile with the signed gap between the user mean x 10 and the critic mean.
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
