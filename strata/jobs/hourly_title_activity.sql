-- Versions and mean score per title and hour of writing, late rows included.
, d AS (SELECT DISTINCT ON (uid, batch_id) * FROM review_feed WHERE written_at IS NOT NULL)
SELECT time_bucket(INTERVAL 1 HOUR, written_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, written_at) + INTERVAL 1 HOUR AS window_end,
       anime_uid, count(*) AS versions, avg(score) AS mean_score
FROM d GROUP BY 1, 2, anime_uid
