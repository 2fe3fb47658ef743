-- Favorited ids naming no silver title.
SELECT anime_id, count(DISTINCT profile) AS profiles, count(*) AS mentions
FROM favorites_bridge
WHERE anime_id NOT IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL)
GROUP BY anime_id
