-- Titles holding at least one percent of all silver reviews, with their review counts.
SELECT anime_id, count(*) AS count_est FROM silver_reviews
GROUP BY anime_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_reviews)
