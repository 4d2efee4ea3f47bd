-- The ten words of each genre's summaries with the highest weight; words of equal weight in alphabetical order.
WITH listed AS (
  SELECT row_number() OVER () AS id, list_distinct(string_split(genres, ',')) AS genres,
    list_distinct(list_transform(regexp_extract_all(summary, '\pL+'), lambda w: lower(w))) AS words
  FROM game_listings WHERE summary IS NOT NULL AND genres IS NOT NULL
),
words AS (SELECT id, unnest(words) AS word FROM listed),
tokens AS (SELECT id, unnest(genres) AS genre FROM listed),
kept AS (SELECT genre, count(*) AS of_genre FROM tokens GROUP BY genre HAVING count(*) >= 20),
everywhere AS (SELECT word, count(*) / (SELECT count(*) FROM listed) AS q FROM words GROUP BY word),
counted AS (SELECT genre, word, count(*) AS num_listings FROM tokens JOIN words USING (id) GROUP BY ALL),
weighted AS (
  SELECT genre, word, num_listings, num_listings / of_genre * ln(num_listings / of_genre / q) AS weight
  FROM counted JOIN kept USING (genre) JOIN everywhere USING (word)
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY weight DESC, word) AS INT) AS position, word, num_listings, weight
FROM weighted QUALIFY position <= 10
