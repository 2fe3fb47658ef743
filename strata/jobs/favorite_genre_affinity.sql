-- Per profile and genre: known favorites carrying it and their share.
, known AS (
    SELECT DISTINCT profile, anime_id FROM favorites_bridge
    WHERE anime_id IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL)),
per_profile AS (SELECT profile, count(*) AS k FROM known GROUP BY profile),
counts AS (
    SELECT k.profile, g.genre, count(DISTINCT k.anime_id) AS titles
    FROM known k JOIN (SELECT DISTINCT anime_id, genre FROM genre_bridge) g ON k.anime_id = g.anime_id
    GROUP BY k.profile, g.genre)
SELECT c.profile, c.genre, c.titles, c.titles / p.k AS share
FROM counts c JOIN per_profile p ON c.profile IS NOT DISTINCT FROM p.profile
