-- Every version of each review and when it was in force.
, landed AS (SELECT DISTINCT ON (uid, batch_id) * FROM review_feed),
steps AS (
    SELECT review_id AS uid, profile, anime_id AS anime_uid, text, score, scores, NULL::TIMESTAMP AS since, -1 AS batch_id
    FROM review_survivors WHERE review_id IS NOT NULL
    UNION ALL SELECT uid, profile, anime_uid, text, score, scores, landed_at, batch_id FROM landed),
marked AS (
    SELECT *, row_number() OVER w = 1
           OR profile IS DISTINCT FROM lag(profile) OVER w OR anime_uid IS DISTINCT FROM lag(anime_uid) OVER w
           OR text IS DISTINCT FROM lag(text) OVER w OR score IS DISTINCT FROM lag(score) OVER w
           OR scores IS DISTINCT FROM lag(scores) OVER w AS new
    FROM steps WINDOW w AS (PARTITION BY uid ORDER BY since NULLS FIRST, batch_id)),
versions AS (
    SELECT uid, CAST(row_number() OVER w AS INTEGER) AS version, profile, anime_uid, text, score, scores, since AS valid_from,
           lead(since) OVER w AS valid_to, lead(uid) OVER w IS NULL AS is_current
    FROM marked WHERE new WINDOW w AS (PARTITION BY uid ORDER BY since NULLS FIRST, batch_id))
SELECT * FROM versions
