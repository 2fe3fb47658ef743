-- Profile and title pairs with more than one review.
SELECT profile, anime_id, count(*) AS reviews, min(review_id) AS first_review_id, max(review_id) AS last_review_id,
       max(review_score) - min(review_score) AS score_spread
FROM silver_reviews GROUP BY profile, anime_id HAVING count(*) > 1
