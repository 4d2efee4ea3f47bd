-- The listing table loaded as Parquet, unchanged.
SELECT * FROM game_listings
