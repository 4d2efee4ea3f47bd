-- Titles on two or more platforms with the range of their scores.
SELECT name, count(DISTINCT platform) AS num_platforms, count(*) AS num_listings,
       min(metascore) AS min_metascore, max(metascore) AS max_metascore,
       min(user_score) AS min_user_score, max(user_score) AS max_user_score
FROM game_listings WHERE name IS NOT NULL AND platform IS NOT NULL
GROUP BY name HAVING count(DISTINCT platform) >= 2
