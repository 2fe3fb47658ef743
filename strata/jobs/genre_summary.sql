-- Per genre: titles listing it, reviews of those titles once per listing, weighted mean score.
SELECT g.genre, count(DISTINCT g.anime_id) AS anime_count, count(r.anime_id) AS review_count,
       avg(r.review_score) AS avg_score
FROM genre_bridge g LEFT JOIN silver_reviews r ON g.anime_id = r.anime_id
GROUP BY g.genre
