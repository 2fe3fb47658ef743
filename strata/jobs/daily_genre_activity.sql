-- Versions per genre and writing day, with the trailing seven-day average.
, d AS (SELECT DISTINCT ON (batch_id, uid) anime_uid, CAST(written_at AS DATE) AS day FROM review_feed WHERE written_at IS NOT NULL),
daily AS (SELECT g.genre, d.day, count(*) AS versions FROM d JOIN genre_bridge g ON d.anime_uid = g.anime_id GROUP BY g.genre, d.day)
SELECT a.genre, a.day, a.versions,
       (SELECT sum(b.versions) FROM daily b WHERE b.genre = a.genre AND b.day BETWEEN a.day - 6 AND a.day) / 7.0 AS avg_7d
FROM daily a
