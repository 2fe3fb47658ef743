-- One row per trimmed profile name with gender, birthday date and age.
SELECT * FROM silver_profiles
