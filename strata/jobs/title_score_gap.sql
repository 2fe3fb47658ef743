-- Catalog score against mean given score.
SELECT t.anime_id, t.score AS catalog_score, avg(r.review_score) AS avg_review_score,
       avg(r.review_score) - t.score AS gap, count(r.review_score) AS reviews
FROM silver_titles t JOIN silver_reviews r ON t.anime_id = r.anime_id
WHERE t.score IS NOT NULL
GROUP BY t.anime_id, t.score
HAVING count(r.review_score) > 0
