-- Rows of all eleven tables of a full refresh.
SELECT 'bronze' AS layer, 'animes' AS table_name, count(*) AS row_count FROM bronze_animes
UNION ALL SELECT 'bronze', 'profiles', count(*) FROM bronze_profiles
UNION ALL SELECT 'bronze', 'reviews', count(*) FROM bronze_reviews
UNION ALL SELECT 'silver', 'animes_transformed', count(*) FROM silver_titles
UNION ALL SELECT 'silver', 'profiles_transformed', count(*) FROM silver_profiles
UNION ALL SELECT 'silver', 'reviews_transformed', count(*) FROM silver_reviews
UNION ALL SELECT 'silver', 'animes_genres', count(*) FROM genre_bridge
UNION ALL SELECT 'silver', 'animes_favorites_users', count(*) FROM favorites_bridge
UNION ALL SELECT 'gold', 'anime_kpis', count(DISTINCT anime_id) FROM silver_reviews
UNION ALL SELECT 'gold', 'genre_trends', count(DISTINCT genre) FROM genre_bridge
UNION ALL SELECT 'gold', 'user_engagement', count(*) FROM silver_profiles
