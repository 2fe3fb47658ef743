-- Ten most-reviewed titles per genre.
, listed AS (SELECT DISTINCT genre, anime_id FROM genre_bridge WHERE anime_id IS NOT NULL),
stats AS (SELECT anime_id, count(*) AS n, avg(review_score) AS m FROM silver_reviews GROUP BY anime_id),
ranked AS (
    SELECT l.genre, l.anime_id, coalesce(s.n, 0) AS review_count, s.m AS avg_score,
           CAST(row_number() OVER (PARTITION BY l.genre ORDER BY coalesce(s.n, 0) DESC, l.anime_id) AS INTEGER) AS rank
    FROM listed l LEFT JOIN stats s ON l.anime_id = s.anime_id)
SELECT r.genre, r.rank, r.anime_id, t.title, r.review_count, r.avg_score
FROM ranked r LEFT JOIN silver_titles t ON r.anime_id = t.anime_id
WHERE r.rank <= 10
