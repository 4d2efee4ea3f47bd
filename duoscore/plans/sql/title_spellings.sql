-- Pairs of names that share four fifths of their words and have the same numbers, all pairs compared.
WITH names AS (
  SELECT name FROM game_listings WHERE name IS NOT NULL
  UNION
  SELECT name FROM series_listings WHERE name IS NOT NULL
), worded AS (
  SELECT name, list_distinct(list_filter(list_transform(
    regexp_extract_all(name, '[\p{L}\p{Nd}]+'),
    lambda w: CASE lower(w)
      WHEN 'ii' THEN '2' WHEN 'iii' THEN '3' WHEN 'iv' THEN '4' WHEN 'v' THEN '5' WHEN 'vi' THEN '6'
      WHEN 'vii' THEN '7' WHEN 'viii' THEN '8' WHEN 'ix' THEN '9' WHEN 'x' THEN '10' ELSE lower(w) END
  ), lambda w: w <> 'part')) AS words
  FROM names
), numbered AS (
  SELECT name, words, list_sort(list_filter(words, lambda w: regexp_full_match(w, '\p{Nd}+'))) AS numbers
  FROM worded WHERE len(words) > 0
), pairs AS (
  SELECT a.name, b.name AS other_name, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
  FROM numbered a JOIN numbered b ON a.numbers = b.numbers AND a.name < b.name
)
SELECT name, other_name, shared / (total - shared) AS similarity
FROM pairs WHERE 5 * shared >= 4 * (total - shared)
