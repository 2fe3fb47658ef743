-- Review pairs and mean score by genre and airing year, per genre, and overall.
, pairs AS (
    SELECT g.genre, CAST(year(t.aired_start_date) AS INTEGER) AS year, r.review_score
    FROM genre_bridge g JOIN silver_reviews r ON g.anime_id = r.anime_id
    LEFT JOIN silver_titles t ON g.anime_id = t.anime_id)
SELECT 'genre_year' AS level, genre, year, count(*) AS reviews, avg(review_score) AS avg_score FROM pairs GROUP BY genre, year
UNION ALL SELECT 'genre', genre, NULL, count(*), avg(review_score) FROM pairs GROUP BY genre
UNION ALL SELECT 'all', NULL, NULL, count(*), avg(review_score) FROM pairs HAVING count(*) > 0
