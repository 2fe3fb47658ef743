-- Distinct landed versions with their landing day.
SELECT DISTINCT ON (uid, batch_id) *, CAST(landed_at AS DATE) AS landing_day FROM review_feed
