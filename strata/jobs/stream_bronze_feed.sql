-- The bronze feed after the whole stream: one row per (uid, batch_id), ids renamed.
SELECT DISTINCT ON (uid, batch_id) uid AS review_id, profile, anime_uid AS anime_id, text, score, scores,
       written_at, batch_id, landed_at
FROM review_feed
