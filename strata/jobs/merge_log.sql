-- Per landed batch: reviews its merge inserts, replaces, removes or rejects.
, landed AS (SELECT DISTINCT ON (uid, batch_id) uid AS review_id, profile, anime_uid, batch_id, landed_at FROM review_feed),
versions AS (
    SELECT review_id, profile, anime_id AS anime_uid, -1 AS batch_id, CAST(NULL AS TIMESTAMP) AS landed_at
    FROM review_survivors WHERE review_id IS NOT NULL
    UNION ALL SELECT * FROM landed),
flagged AS (
    SELECT *, coalesce(trim(profile) IN (SELECT profile FROM silver_profiles WHERE profile IS NOT NULL), false)
              AND coalesce(anime_uid IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL), false) AS present
    FROM versions),
steps AS (
    SELECT *, coalesce(lag(present) OVER (PARTITION BY review_id ORDER BY batch_id), false) AS was FROM flagged)
SELECT batch_id, max(landed_at) AS landed_at,
       count(*) FILTER (WHERE NOT was AND present) AS inserted,
       count(*) FILTER (WHERE was AND present) AS replaced,
       count(*) FILTER (WHERE was AND NOT present) AS removed,
       count(*) FILTER (WHERE NOT was AND NOT present) AS rejected
FROM steps WHERE batch_id >= 0 GROUP BY batch_id
