-- Both means and the listing count per age rating (NULL rating kept, at least 20 rows).
SELECT rating, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM game_listings GROUP BY rating HAVING count(*) >= 20
ORDER BY avg_metascore DESC NULLS LAST, rating ASC NULLS LAST
