-- Versions landing more than a day after writing, with the delay in whole seconds.
SELECT DISTINCT ON (uid, batch_id) uid, batch_id, anime_uid, written_at, landed_at,
       CAST(floor(epoch_us(landed_at) / 1e6 - epoch_us(written_at) / 1e6) AS BIGINT) AS delay_seconds
FROM review_feed
WHERE epoch_us(landed_at) - epoch_us(written_at) > 86400000000
