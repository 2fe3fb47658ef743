-- Title-genre bridge rows.
SELECT * FROM genre_bridge
