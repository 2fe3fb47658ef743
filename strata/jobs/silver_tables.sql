-- Bronze and silver tables of the exports as common table expressions, for DuckDB over views
-- named animes, profiles and reviews. Query files that start with a comma or SELECT continue
-- this prefix. Load time 2021-02-28 00:00:00, as-of date 2021-02-28.
WITH bronze_animes AS (
    SELECT uid AS anime_id, title, synopsis, genre, aired, episodes, popularity, ranked, score,
           TIMESTAMP '2021-02-28 00:00:00' AS ingestion_date
    FROM animes
), bronze_profiles AS (
    SELECT profile, gender, birthday, favorites_anime, TIMESTAMP '2021-02-28 00:00:00' AS ingestion_date
    FROM profiles
), bronze_reviews AS (
    SELECT uid AS review_id, profile, anime_uid AS anime_id, text, score, scores,
           TIMESTAMP '2021-02-28 00:00:00' AS ingestion_date
    FROM reviews
), title_survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY
            title ASC NULLS LAST, synopsis ASC NULLS LAST, genre ASC NULLS LAST, aired ASC NULLS LAST,
            episodes ASC NULLS LAST, popularity ASC NULLS LAST, ranked ASC NULLS LAST, score ASC NULLS LAST) AS rn
        FROM bronze_animes) WHERE rn = 1
), profile_survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (trim(profile) AS profile), row_number() OVER (PARTITION BY trim(profile) ORDER BY
            gender ASC NULLS LAST, birthday ASC NULLS LAST, favorites_anime ASC NULLS LAST) AS rn
        FROM bronze_profiles) WHERE rn = 1
), review_survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
            profile ASC NULLS LAST, anime_id ASC NULLS LAST, text ASC NULLS LAST, score ASC NULLS LAST,
            scores ASC NULLS LAST) AS rn
        FROM bronze_reviews) WHERE rn = 1
), aired_texts AS (
    SELECT *,
           CASE WHEN contains(a, 'to') THEN string_split(a, ' to ')[1] ELSE a END AS start_text,
           CASE WHEN contains(a, 'to') AND NOT ends_with(a, '?') THEN string_split(a, ' to ')[2] END AS end_text
    FROM (SELECT *, trim(aired) AS a FROM title_survivors)
), silver_titles AS (
    SELECT anime_id, trim(title) AS title, synopsis,
           TRY_CAST(trunc(episodes) AS INTEGER) AS episodes, popularity,
           TRY_CAST(trunc(ranked) AS INTEGER) AS ranked, score,
           CASE WHEN regexp_full_match(start_text, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(start_text, '%b %d, %Y') AS DATE) END AS aired_start_date,
           CASE WHEN regexp_full_match(end_text, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(end_text, '%b %d, %Y') AS DATE) END AS aired_end_date
    FROM aired_texts
), profile_dates AS (
    SELECT profile, gender,
           CASE WHEN regexp_full_match(birthday, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(birthday, '%b %d, %Y') AS DATE) END AS birthday_date
    FROM profile_survivors
), silver_profiles AS (
    SELECT profile,
           CASE WHEN gender IS NULL THEN 'Unknown'
                ELSE array_to_string(list_transform(string_split(lower(trim(gender)), ' '),
                                     lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS gender,
           birthday_date,
           CAST(floor((
               (year(DATE '2021-02-28') - year(birthday_date)) * 12 + (month(DATE '2021-02-28') - month(birthday_date))
               + CASE WHEN day(DATE '2021-02-28') = day(birthday_date)
                        OR (DATE '2021-02-28' = last_day(DATE '2021-02-28') AND birthday_date = last_day(birthday_date))
                      THEN 0
                      ELSE (day(DATE '2021-02-28') - day(birthday_date)) / 31.0 END
           ) / 12) AS BIGINT) AS age
    FROM profile_dates
), score_json AS (
    SELECT *, CASE WHEN json_valid(replace(scores, '''', '"')) AND json_type(replace(scores, '''', '"')) = 'OBJECT'
                   THEN replace(scores, '''', '"')::JSON END AS j
    FROM review_survivors
), score_text AS (
    SELECT review_id, trim(profile) AS profile, anime_id, trim(text) AS text, CAST(score AS DOUBLE) AS review_score,
           json_extract_string(j, '$.Overall') AS o, json_extract_string(j, '$.Story') AS st,
           json_extract_string(j, '$.Animation') AS an, json_extract_string(j, '$.Sound') AS so,
           json_extract_string(j, '$.Character') AS ch, json_extract_string(j, '$.Enjoyment') AS en
    FROM score_json
), cleaned_reviews AS (
    SELECT review_id, profile, anime_id, text, review_score,
           CASE WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS INTEGER) END AS score_overall,
           CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS score_story,
           CASE WHEN regexp_full_match(an, '[+-]?[0-9]+') THEN TRY_CAST(an AS INTEGER) END AS score_animation,
           CASE WHEN regexp_full_match(so, '[+-]?[0-9]+') THEN TRY_CAST(so AS INTEGER) END AS score_sound,
           CASE WHEN regexp_full_match(ch, '[+-]?[0-9]+') THEN TRY_CAST(ch AS INTEGER) END AS score_character,
           CASE WHEN regexp_full_match(en, '[+-]?[0-9]+') THEN TRY_CAST(en AS INTEGER) END AS score_enjoyment
    FROM score_text
), silver_reviews AS (
    SELECT * FROM cleaned_reviews r
    WHERE r.profile IN (SELECT profile FROM silver_profiles WHERE profile IS NOT NULL)
      AND r.anime_id IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL)
), genre_bridge AS (
    SELECT anime_id, trim(g) AS genre
    FROM (SELECT anime_id, unnest(regexp_split_to_array(regexp_replace(genre, '[\[\]'']', '', 'g'), ',\s*')) AS g
          FROM title_survivors WHERE genre IS NOT NULL)
), favorites_bridge AS (
    SELECT profile, CAST(f AS BIGINT) AS anime_id
    FROM (SELECT profile, unnest(regexp_split_to_array(regexp_replace(favorites_anime, '[\[\]'']', '', 'g'), ',\s*')) AS f
          FROM profile_survivors WHERE favorites_anime IS NOT NULL)
    WHERE regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS BIGINT) IS NOT NULL
)
