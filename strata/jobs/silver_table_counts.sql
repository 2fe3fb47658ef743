-- Rows of each silver table.
SELECT 'animes_transformed' AS table_name, count(*) AS row_count FROM silver_titles
UNION ALL SELECT 'profiles_transformed', count(*) FROM silver_profiles
UNION ALL SELECT 'reviews_transformed', count(*) FROM silver_reviews
UNION ALL SELECT 'animes_genres', count(*) FROM genre_bridge
UNION ALL SELECT 'animes_favorites_users', count(*) FROM favorites_bridge
