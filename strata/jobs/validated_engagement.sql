-- Profile engagement over silver reviews after merging the landed versions that pass validation.
, d AS (SELECT DISTINCT ON (batch_id, uid) * FROM review_feed),
j AS (SELECT *, CASE WHEN json_valid(replace(scores, '''', '"')) AND json_type(replace(scores, '''', '"')) = 'OBJECT'
                     THEN json_extract_string(replace(scores, '''', '"'), '$.Overall') END AS o FROM d),
reasons AS (
SELECT uid, batch_id,
       CASE WHEN trim(profile) IS NULL OR trim(profile) = '' THEN 'profile'
            WHEN anime_uid IS NULL OR anime_uid <= 0 THEN 'title'
            WHEN score IS NULL OR score < 0 OR score > 10 THEN 'score'
            WHEN NOT coalesce(regexp_full_match(o, '[+-]?[0-9]+') AND TRY_CAST(o AS INTEGER) IS NOT NULL, false) THEN 'scores'
            WHEN written_at IS NULL OR written_at > landed_at THEN 'time' END AS reason
FROM j),
landed AS (SELECT uid AS review_id, profile, anime_uid AS anime_id, text, score, scores, batch_id AS v
           FROM d JOIN reasons USING (uid, batch_id) WHERE reason IS NULL),
cur AS (SELECT * EXCLUDE (rn, v) FROM (
          SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY v DESC) AS rn
          FROM (SELECT review_id, profile, anime_id, text, score, scores, -1 AS v FROM review_survivors
                UNION ALL SELECT * FROM landed)) WHERE rn = 1),
js AS (SELECT *, CASE WHEN json_valid(replace(scores, '''', '"')) AND json_type(replace(scores, '''', '"')) = 'OBJECT'
                      THEN replace(scores, '''', '"')::JSON END AS j FROM cur),
tx AS (SELECT review_id, trim(profile) AS profile, anime_id, trim(text) AS text, CAST(score AS DOUBLE) AS review_score,
              json_extract_string(j, '$.Overall') AS o, json_extract_string(j, '$.Story') AS st,
              json_extract_string(j, '$.Animation') AS an, json_extract_string(j, '$.Sound') AS so,
              json_extract_string(j, '$.Character') AS ch, json_extract_string(j, '$.Enjoyment') AS en FROM js),
merged AS (
    SELECT review_id, profile, anime_id, text, review_score,
           CASE WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS INTEGER) END AS score_overall,
           CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS score_story,
           CASE WHEN regexp_full_match(an, '[+-]?[0-9]+') THEN TRY_CAST(an AS INTEGER) END AS score_animation,
           CASE WHEN regexp_full_match(so, '[+-]?[0-9]+') THEN TRY_CAST(so AS INTEGER) END AS score_sound,
           CASE WHEN regexp_full_match(ch, '[+-]?[0-9]+') THEN TRY_CAST(ch AS INTEGER) END AS score_character,
           CASE WHEN regexp_full_match(en, '[+-]?[0-9]+') THEN TRY_CAST(en AS INTEGER) END AS score_enjoyment
    FROM tx
    WHERE profile IN (SELECT profile FROM silver_profiles WHERE profile IS NOT NULL)
      AND anime_id IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL))
, written AS (
    SELECT profile, count(*) AS total_reviews, avg(review_score) AS avg_given_score
    FROM merged GROUP BY profile
), favored AS (
    SELECT profile, count(DISTINCT anime_id) AS favorites_count
    FROM favorites_bridge WHERE profile IS NOT NULL GROUP BY profile
), overlap AS (
    SELECT f.profile, count(DISTINCT f.anime_id) AS reviewed_favorites_count
    FROM favorites_bridge f JOIN merged r ON f.profile = r.profile AND f.anime_id = r.anime_id
    GROUP BY f.profile
)
SELECT p.profile, coalesce(w.total_reviews, 0) AS total_reviews, w.avg_given_score,
       f.favorites_count, o.reviewed_favorites_count
FROM silver_profiles p
LEFT JOIN written w ON p.profile = w.profile
LEFT JOIN favored f ON p.profile = f.profile
LEFT JOIN overlap o ON p.profile = o.profile
