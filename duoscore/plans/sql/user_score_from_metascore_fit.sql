-- Least-squares line from critic score to user score over fully scored, non-NaN listings.
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(metascore) > 0 THEN regr_slope(user_score, metascore) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(metascore) > 0 THEN regr_intercept(user_score, metascore) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(metascore) > 0 AND var_pop(user_score) > 0
            THEN regr_r2(user_score, metascore) END AS r2,
       CASE WHEN count(*) >= 2 AND var_pop(metascore) > 0
            THEN sqrt(greatest(var_pop(user_score) * (1 - regr_r2(user_score, metascore)), 0)) END AS rmse
FROM game_listings
WHERE metascore IS NOT NULL AND user_score IS NOT NULL AND NOT isnan(user_score)
