-- Sets of two and three genres by joining each listing's genres with themselves.
WITH listed AS (
  SELECT row_number() OVER () AS id, list_distinct(string_split(genres, ',')) AS tokens, metascore, user_score
  FROM game_listings WHERE genres IS NOT NULL
), g AS (
  SELECT id, unnest(tokens) AS genre, metascore, user_score FROM listed
), own AS (
  SELECT genre, count(*) / (SELECT count(*) FROM listed) AS share, avg(metascore) AS m, avg(user_score) AS u FROM g GROUP BY genre
), sets AS (
  SELECT a.genre AS x, b.genre AS y, NULL AS z, a.metascore, a.user_score
  FROM g a JOIN g b ON a.id = b.id AND a.genre < b.genre
  UNION ALL
  SELECT a.genre, b.genre, c.genre, a.metascore, a.user_score
  FROM g a JOIN g b ON a.id = b.id AND a.genre < b.genre JOIN g c ON a.id = c.id AND b.genre < c.genre
), counted AS (
  SELECT x, y, z, count(*) AS n, avg(metascore) AS m, avg(user_score) AS u FROM sets GROUP BY x, y, z HAVING count(*) >= 20
)
SELECT x || ',' || y || coalesce(',' || z, '') AS combination, n AS num_games,
  n / (SELECT count(*) FROM listed) / (ox.share * oy.share * CASE WHEN z IS NULL THEN 1 ELSE oz.share END) AS lift,
  counted.m AS avg_metascore, counted.u AS avg_user_score,
  CASE WHEN z IS NULL THEN (ox.m + oy.m) / 2 ELSE (ox.m + oy.m + oz.m) / 3 END AS genres_metascore,
  CASE WHEN z IS NULL THEN (ox.u + oy.u) / 2 ELSE (ox.u + oy.u + oz.u) / 3 END AS genres_user_score
FROM counted JOIN own ox ON ox.genre = x JOIN own oy ON oy.genre = y LEFT JOIN own oz ON oz.genre = z
