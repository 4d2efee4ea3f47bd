-- Per column: total rows, NULL, empty and edge-space cells, and exact distinct values.
SELECT column_name, total_rows, null_count, empty_count, padded_count, distinct_count
FROM (
SELECT 0 AS ord, 'link' AS column_name, count(*) AS total_rows, count(*) - count(link) AS null_count,
       count(*) FILTER (WHERE link = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(link, ' ') OR ends_with(link, ' ')) AS padded_count,
       count(DISTINCT link) AS distinct_count
FROM game_listings
UNION ALL
SELECT 1 AS ord, 'name' AS column_name, count(*) AS total_rows, count(*) - count(name) AS null_count,
       count(*) FILTER (WHERE name = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(name, ' ') OR ends_with(name, ' ')) AS padded_count,
       count(DISTINCT name) AS distinct_count
FROM game_listings
UNION ALL
SELECT 2 AS ord, 'developer' AS column_name, count(*) AS total_rows, count(*) - count(developer) AS null_count,
       count(*) FILTER (WHERE developer = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(developer, ' ') OR ends_with(developer, ' ')) AS padded_count,
       count(DISTINCT developer) AS distinct_count
FROM game_listings
UNION ALL
SELECT 3 AS ord, 'publisher' AS column_name, count(*) AS total_rows, count(*) - count(publisher) AS null_count,
       count(*) FILTER (WHERE publisher = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(publisher, ' ') OR ends_with(publisher, ' ')) AS padded_count,
       count(DISTINCT publisher) AS distinct_count
FROM game_listings
UNION ALL
SELECT 4 AS ord, 'summary' AS column_name, count(*) AS total_rows, count(*) - count(summary) AS null_count,
       count(*) FILTER (WHERE summary = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(summary, ' ') OR ends_with(summary, ' ')) AS padded_count,
       count(DISTINCT summary) AS distinct_count
FROM game_listings
UNION ALL
SELECT 5 AS ord, 'genres' AS column_name, count(*) AS total_rows, count(*) - count(genres) AS null_count,
       count(*) FILTER (WHERE genres = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(genres, ' ') OR ends_with(genres, ' ')) AS padded_count,
       count(DISTINCT genres) AS distinct_count
FROM game_listings
UNION ALL
SELECT 6 AS ord, 'rating' AS column_name, count(*) AS total_rows, count(*) - count(rating) AS null_count,
       count(*) FILTER (WHERE rating = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(rating, ' ') OR ends_with(rating, ' ')) AS padded_count,
       count(DISTINCT rating) AS distinct_count
FROM game_listings
UNION ALL
SELECT 7 AS ord, 'platform' AS column_name, count(*) AS total_rows, count(*) - count(platform) AS null_count,
       count(*) FILTER (WHERE platform = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(platform, ' ') OR ends_with(platform, ' ')) AS padded_count,
       count(DISTINCT platform) AS distinct_count
FROM game_listings
UNION ALL
SELECT 8 AS ord, 'release_date' AS column_name, count(*) AS total_rows, count(*) - count(release_date) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT release_date) AS distinct_count
FROM game_listings
UNION ALL
SELECT 9 AS ord, 'metascore' AS column_name, count(*) AS total_rows, count(*) - count(metascore) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT metascore) AS distinct_count
FROM game_listings
UNION ALL
SELECT 10 AS ord, 'critic_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(critic_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT critic_reviews_count) AS distinct_count
FROM game_listings
UNION ALL
SELECT 11 AS ord, 'positive_critic_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(positive_critic_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT positive_critic_reviews_count) AS distinct_count
FROM game_listings
UNION ALL
SELECT 12 AS ord, 'mixed_critic_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(mixed_critic_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT mixed_critic_reviews_count) AS distinct_count
FROM game_listings
UNION ALL
SELECT 13 AS ord, 'negative_critic_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(negative_critic_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT negative_critic_reviews_count) AS distinct_count
FROM game_listings
UNION ALL
SELECT 14 AS ord, 'user_score' AS column_name, count(*) AS total_rows, count(*) - count(user_score) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT user_score) AS distinct_count
FROM game_listings
UNION ALL
SELECT 15 AS ord, 'user_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(user_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT user_reviews_count) AS distinct_count
FROM game_listings
UNION ALL
SELECT 16 AS ord, 'positive_user_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(positive_user_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT positive_user_reviews_count) AS distinct_count
FROM game_listings
UNION ALL
SELECT 17 AS ord, 'mixed_user_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(mixed_user_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT mixed_user_reviews_count) AS distinct_count
FROM game_listings
UNION ALL
SELECT 18 AS ord, 'negative_user_reviews_count' AS column_name, count(*) AS total_rows, count(*) - count(negative_user_reviews_count) AS null_count,
       CAST(NULL AS BIGINT) AS empty_count,
       CAST(NULL AS BIGINT) AS padded_count,
       count(DISTINCT negative_user_reviews_count) AS distinct_count
FROM game_listings
)
ORDER BY ord
