-- Every distinct landed version with its first failed rule.
, d AS (SELECT DISTINCT ON (batch_id, uid) * FROM review_feed),
j AS (SELECT *, CASE WHEN json_valid(replace(scores, '''', '"')) AND json_type(replace(scores, '''', '"')) = 'OBJECT'
                     THEN json_extract_string(replace(scores, '''', '"'), '$.Overall') END AS o FROM d)
SELECT uid, batch_id,
       CASE WHEN trim(profile) IS NULL OR trim(profile) = '' THEN 'profile'
            WHEN anime_uid IS NULL OR anime_uid <= 0 THEN 'title'
            WHEN score IS NULL OR score < 0 OR score > 10 THEN 'score'
            WHEN NOT coalesce(regexp_full_match(o, '[+-]?[0-9]+') AND TRY_CAST(o AS INTEGER) IS NOT NULL, false) THEN 'scores'
            WHEN written_at IS NULL OR written_at > landed_at THEN 'time' END AS reason
FROM j
