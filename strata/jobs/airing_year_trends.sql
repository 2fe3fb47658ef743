-- Per airing year: titles, reviewed titles, reviews and means.
, dated AS (SELECT anime_id, CAST(year(aired_start_date) AS INTEGER) AS year, score FROM silver_titles
            WHERE aired_start_date IS NOT NULL),
stats AS (SELECT anime_id, count(*) AS n FROM silver_reviews GROUP BY anime_id)
SELECT d.year, count(*) AS titles, count(*) FILTER (WHERE s.n > 0) AS reviewed_titles, coalesce(sum(s.n), 0) AS reviews,
       (SELECT avg(r.review_score) FROM silver_reviews r JOIN dated d2 ON r.anime_id = d2.anime_id WHERE d2.year = d.year) AS avg_review_score,
       avg(d.score) AS avg_catalog_score
FROM dated d LEFT JOIN stats s ON d.anime_id = s.anime_id
GROUP BY d.year
