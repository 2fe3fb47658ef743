-- Deduplicated reviews the reference check drops, with the reason.
SELECT review_id, profile, anime_id,
       CASE WHEN NOT p_ok AND NOT t_ok THEN 'both' WHEN NOT p_ok THEN 'profile' ELSE 'title' END AS reason
FROM (
    SELECT review_id, profile, anime_id,
           coalesce(profile IN (SELECT profile FROM silver_profiles WHERE profile IS NOT NULL), false) AS p_ok,
           coalesce(anime_id IN (SELECT anime_id FROM silver_titles WHERE anime_id IS NOT NULL), false) AS t_ok
    FROM cleaned_reviews)
WHERE NOT (p_ok AND t_ok)
