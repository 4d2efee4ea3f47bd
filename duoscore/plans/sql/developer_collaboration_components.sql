-- Developers joined through shared listing credits: the smallest token of each network and its size.
WITH RECURSIVE cells AS (
  SELECT list_filter(string_split(developer, ','), lambda t: t <> '') AS tokens
  FROM game_listings WHERE developer IS NOT NULL
), credited AS (
  SELECT list_min(tokens) AS hub, unnest(tokens) AS node FROM cells WHERE len(tokens) > 0
), edges AS (
  SELECT DISTINCT node AS a, hub AS b FROM credited WHERE node <> hub
  UNION
  SELECT DISTINCT hub AS a, node AS b FROM credited WHERE node <> hub
), reach(node, other) AS (
  SELECT DISTINCT node, node FROM credited
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
)
SELECT node AS developer, min(other) AS network, count(*) AS network_size
FROM reach GROUP BY node
