-- Per title: favoriting, reviewing and both.
, fav AS (SELECT DISTINCT anime_id, profile FROM favorites_bridge WHERE profile IS NOT NULL
          AND anime_id IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL)),
rev AS (SELECT DISTINCT anime_id, profile FROM silver_reviews WHERE profile IS NOT NULL),
ids AS (SELECT anime_id FROM fav UNION SELECT anime_id FROM rev)
SELECT i.anime_id,
       (SELECT count(*) FROM fav f WHERE f.anime_id = i.anime_id) AS favoriters,
       (SELECT count(*) FROM rev r WHERE r.anime_id = i.anime_id) AS reviewers,
       (SELECT count(*) FROM fav f JOIN rev r ON f.anime_id = r.anime_id AND f.profile = r.profile
        WHERE f.anime_id = i.anime_id) AS both
FROM ids i
