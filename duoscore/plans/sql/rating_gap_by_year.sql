-- Per (release year, age rating): listing count, both score means and the signed user-minus-critic gap.
SELECT CAST(year(release_date) AS INT) AS year, rating,
       avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score, count(*) AS num_games,
       avg(user_score) * 10 - avg(metascore) AS gap
FROM game_listings WHERE release_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST
