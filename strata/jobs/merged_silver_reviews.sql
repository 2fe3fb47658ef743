-- Silver reviews after merging every landed batch, newest version winning.
, landed AS (SELECT DISTINCT ON (uid, batch_id) uid AS review_id, profile, anime_uid AS anime_id, text, score, scores, batch_id AS v
             FROM review_feed),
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
SELECT * FROM merged
