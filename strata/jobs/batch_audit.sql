-- Per landed batch: counts and problem counts.
, d AS (SELECT DISTINCT ON (batch_id, uid) * FROM review_feed),
c AS (SELECT batch_id, uid, count(*) AS copies FROM review_feed GROUP BY batch_id, uid),
j AS (SELECT *, CASE WHEN json_valid(replace(scores, '''', '"')) AND json_type(replace(scores, '''', '"')) = 'OBJECT'
                     THEN json_extract_string(replace(scores, '''', '"'), '$.Overall') END AS o FROM d)
SELECT j.batch_id, max(j.landed_at) AS landed_at, sum(c.copies) AS rows, count(*) AS distinct_uids,
       max(c.copies) > 1 AS delivered_twice,
       count(*) FILTER (WHERE trim(j.profile) IS NULL OR trim(j.profile) NOT IN (SELECT profile FROM silver_profiles WHERE profile IS NOT NULL)) AS unknown_profile,
       count(*) FILTER (WHERE j.anime_uid IS NULL OR j.anime_uid NOT IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL)) AS unknown_title,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(o, '[+-]?[0-9]+') AND TRY_CAST(o AS INTEGER) IS NOT NULL, false)) AS bad_scores,
       count(*) FILTER (WHERE epoch_us(j.landed_at) - epoch_us(j.written_at) > 86400000000) AS late
FROM j JOIN c ON j.batch_id = c.batch_id AND j.uid = c.uid
GROUP BY j.batch_id
