-- One row per listing and genre token, with the token's 1-based position.
SELECT link, name, platform, CAST(generate_subscripts(g, 1) AS INT) AS position, unnest(g) AS genre
FROM (SELECT link, name, platform, string_split(genres, ',') AS g
      FROM game_listings WHERE genres IS NOT NULL)
