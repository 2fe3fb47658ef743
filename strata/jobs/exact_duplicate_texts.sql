-- Non-empty review texts held by several reviews.
SELECT text, count(*) AS reviews, count(DISTINCT anime_id) AS titles, count(DISTINCT profile) AS profiles
FROM silver_reviews WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING count(*) > 1
