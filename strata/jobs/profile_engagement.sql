-- Per silver profile: reviews, mean score given, distinct favorites, distinct reviewed favorites.
, written AS (
    SELECT profile, count(*) AS total_reviews, avg(review_score) AS avg_given_score
    FROM silver_reviews GROUP BY profile
), favored AS (
    SELECT profile, count(DISTINCT anime_id) AS favorites_count
    FROM favorites_bridge WHERE profile IS NOT NULL GROUP BY profile
), overlap AS (
    SELECT f.profile, count(DISTINCT f.anime_id) AS reviewed_favorites_count
    FROM favorites_bridge f JOIN silver_reviews r ON f.profile = r.profile AND f.anime_id = r.anime_id
    GROUP BY f.profile
)
SELECT p.profile, coalesce(w.total_reviews, 0) AS total_reviews, w.avg_given_score,
       f.favorites_count, o.reviewed_favorites_count
FROM silver_profiles p
LEFT JOIN written w ON p.profile = w.profile
LEFT JOIN favored f ON p.profile = f.profile
LEFT JOIN overlap o ON p.profile = o.profile
