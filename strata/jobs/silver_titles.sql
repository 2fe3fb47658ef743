-- One typed row per title.
SELECT * FROM silver_titles
