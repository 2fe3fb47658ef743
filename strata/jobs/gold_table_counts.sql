-- Rows of each gold table: reviewed titles, genres, silver profiles.
SELECT 'anime_kpis' AS table_name, count(DISTINCT anime_id) AS row_count FROM silver_reviews
UNION ALL SELECT 'genre_trends', count(DISTINCT genre) FROM genre_bridge
UNION ALL SELECT 'user_engagement', count(*) FROM silver_profiles
