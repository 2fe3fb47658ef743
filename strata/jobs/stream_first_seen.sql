-- The first landed version of every review id.
SELECT DISTINCT ON (uid) uid, profile, anime_uid, text, score, scores, written_at, batch_id, landed_at
FROM review_feed ORDER BY uid, batch_id
