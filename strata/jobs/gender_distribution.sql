-- Silver profiles per normalised gender.
SELECT gender, count(*) AS profiles FROM silver_profiles GROUP BY gender
