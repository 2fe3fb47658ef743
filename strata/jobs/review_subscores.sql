-- Every exported sub-score dict text as six integer columns.
, j AS (
    SELECT uid, scores,
           CASE WHEN json_valid(replace(scores, '''', '"')) AND json_type(replace(scores, '''', '"')) = 'OBJECT'
                THEN replace(scores, '''', '"')::JSON END AS d
    FROM reviews
), t AS (
    SELECT uid, scores, json_extract_string(d, '$.Overall') AS o, json_extract_string(d, '$.Story') AS st,
           json_extract_string(d, '$.Animation') AS an, json_extract_string(d, '$.Sound') AS so,
           json_extract_string(d, '$.Character') AS ch, json_extract_string(d, '$.Enjoyment') AS en
    FROM j
)
SELECT uid, scores,
       CASE WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS INTEGER) END AS score_overall,
       CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS score_story,
       CASE WHEN regexp_full_match(an, '[+-]?[0-9]+') THEN TRY_CAST(an AS INTEGER) END AS score_animation,
       CASE WHEN regexp_full_match(so, '[+-]?[0-9]+') THEN TRY_CAST(so AS INTEGER) END AS score_sound,
       CASE WHEN regexp_full_match(ch, '[+-]?[0-9]+') THEN TRY_CAST(ch AS INTEGER) END AS score_character,
       CASE WHEN regexp_full_match(en, '[+-]?[0-9]+') THEN TRY_CAST(en AS INTEGER) END AS score_enjoyment
FROM t
