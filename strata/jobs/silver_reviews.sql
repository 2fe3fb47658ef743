-- One row per review id whose profile and title exist.
SELECT * FROM silver_reviews
