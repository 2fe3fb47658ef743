-- The review export as stored.
SELECT * FROM reviews
