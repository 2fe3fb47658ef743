-- Silver profiles with no review and no favorite.
SELECT profile, gender, age FROM silver_profiles p
WHERE NOT EXISTS (SELECT 1 FROM silver_reviews r WHERE r.profile = p.profile)
  AND NOT EXISTS (SELECT 1 FROM favorites_bridge f WHERE f.profile = p.profile)
