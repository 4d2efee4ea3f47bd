-- Mean critic and user score per release year over every listing.
SELECT CAST(year(release_date) AS INT) AS year,
       avg(metascore) AS avg_metascore,
       avg(user_score) AS avg_user_score
FROM game_listings
WHERE release_date IS NOT NULL
GROUP BY 1
ORDER BY 1
