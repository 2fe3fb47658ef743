-- The title export as stored.
SELECT * FROM animes
