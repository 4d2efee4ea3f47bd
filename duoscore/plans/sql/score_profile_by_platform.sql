-- Both means and the listing count per platform (NULL platform kept, at least 20 rows).
SELECT platform, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games
FROM game_listings GROUP BY platform HAVING count(*) >= 20
ORDER BY avg_metascore DESC NULLS LAST, platform ASC NULLS LAST
