-- Bronze reviews: every exported record with ids renamed and the fixed load time.
SELECT * FROM bronze_reviews
