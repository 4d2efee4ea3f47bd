-- Both means and the pair count per (release year, genre token).
SELECT year, genre, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM (SELECT CAST(year(release_date) AS INT) AS year,
             unnest(string_split(genres, ',')) AS genre, metascore, user_score
      FROM game_listings WHERE release_date IS NOT NULL AND genres IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST
