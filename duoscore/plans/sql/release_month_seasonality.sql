-- Listing count and both score means per calendar month of release.
SELECT CAST(month(release_date) AS INT) AS month, count(*) AS num_listings,
       avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score
FROM game_listings WHERE release_date IS NOT NULL
GROUP BY 1 ORDER BY 1
