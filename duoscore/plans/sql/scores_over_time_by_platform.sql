-- Both means and the listing count per (release year, platform).
SELECT CAST(year(release_date) AS INT) AS year, platform,
       avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score, count(*) AS num_games
FROM game_listings WHERE release_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST
