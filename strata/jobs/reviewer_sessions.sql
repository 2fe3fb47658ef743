-- Writing sessions per profile: versions at most 30 minutes apart.
, d AS (SELECT DISTINCT ON (batch_id, uid) trim(profile) AS profile, written_at, anime_uid FROM review_feed),
r AS (SELECT * FROM d WHERE written_at IS NOT NULL AND profile IS NOT NULL AND profile <> ''),
g AS (SELECT *, CASE WHEN lag(written_at) OVER w IS NULL
                       OR epoch_us(written_at) - epoch_us(lag(written_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY profile ORDER BY written_at)),
s AS (SELECT *, sum(new) OVER (PARTITION BY profile ORDER BY written_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT profile, min(written_at) AS session_start, max(written_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS versions, count(DISTINCT anime_uid) AS titles
FROM s GROUP BY profile, sid
