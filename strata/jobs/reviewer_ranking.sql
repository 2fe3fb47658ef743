-- Reviewers by reviews written, dense rank and share.
, per AS (SELECT profile, count(*) AS reviews FROM silver_reviews GROUP BY profile)
SELECT profile, reviews, CAST(dense_rank() OVER (ORDER BY reviews DESC) AS INTEGER) AS rank,
       reviews / (SELECT count(*) FROM silver_reviews) AS share
FROM per
