-- Per bronze table: rows, distinct keys, NULL-key rows and exact repeats.
SELECT 'animes' AS table_name, count(*) AS rows, count(DISTINCT anime_id) AS distinct_keys,
       count(*) FILTER (WHERE anime_id IS NULL) AS null_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_animes)) AS repeated_rows
FROM bronze_animes
UNION ALL
SELECT 'profiles', count(*), count(DISTINCT profile), count(*) FILTER (WHERE profile IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_profiles))
FROM bronze_profiles
UNION ALL
SELECT 'reviews', count(*), count(DISTINCT review_id), count(*) FILTER (WHERE review_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_reviews))
FROM bronze_reviews
