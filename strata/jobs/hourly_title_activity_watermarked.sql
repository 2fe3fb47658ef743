-- Hourly versions per title with a two-hour watermark taken from earlier batches.
, d AS (SELECT DISTINCT ON (uid, batch_id) * FROM review_feed),
bm AS (SELECT batch_id, max(written_at) AS mx FROM d GROUP BY batch_id),
wm AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS w
       FROM bm),
r AS (SELECT d.*, time_bucket(INTERVAL 1 HOUR, d.written_at) AS ws, wm.w FROM d JOIN wm ON d.batch_id = wm.batch_id
      WHERE d.written_at IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, anime_uid, count(*) AS versions, avg(score) AS mean_score
FROM r WHERE w IS NULL OR ws + INTERVAL 1 HOUR > w
GROUP BY ws, anime_uid
