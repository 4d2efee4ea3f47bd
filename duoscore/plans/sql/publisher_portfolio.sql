-- Per publisher: listings, distinct titles and platforms, both score means.
SELECT publisher, count(*) AS num_listings, count(DISTINCT name) AS num_titles,
       count(DISTINCT platform) AS num_platforms,
       avg(metascore) AS avg_metascore, avg(user_score) AS avg_user_score
FROM game_listings WHERE publisher IS NOT NULL
GROUP BY publisher ORDER BY num_listings DESC, publisher ASC NULLS LAST
