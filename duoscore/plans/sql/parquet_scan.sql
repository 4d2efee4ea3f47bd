-- The listing table, unchanged.
SELECT * FROM game_listings
