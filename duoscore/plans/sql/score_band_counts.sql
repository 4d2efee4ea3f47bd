-- Listings per critic band of 10 (90 holds 90-100) and per user band of 1 (9 holds 9-10).
SELECT audience, band, count(*) AS num_listings FROM (
  SELECT 'critic' AS audience, CAST(least(floor(metascore / 10) * 10, 90) AS INT) AS band
  FROM game_listings WHERE metascore IS NOT NULL
  UNION ALL
  SELECT 'user', CAST(least(floor(user_score), 9) AS INT)
  FROM game_listings WHERE user_score IS NOT NULL AND NOT isnan(user_score)
) GROUP BY 1, 2 ORDER BY 1, 2
