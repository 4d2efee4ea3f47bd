-- Per platform over fully scored listings: both means, the count and their unsigned gap.
SELECT platform, avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score,
       count(*) AS num_games, abs(avg(metascore) - avg(user_score) * 10) AS gap
FROM game_listings
WHERE metascore IS NOT NULL AND user_score IS NOT NULL AND platform IS NOT NULL
GROUP BY platform ORDER BY gap DESC NULLS LAST, platform ASC NULLS LAST
