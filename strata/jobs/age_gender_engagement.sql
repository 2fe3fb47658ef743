-- Engagement per gender and age band.
, per AS (SELECT profile, count(*) AS n FROM silver_reviews GROUP BY profile),
banded AS (
    SELECT p.profile, p.gender,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24'
                WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' ELSE '45+' END AS age_band
    FROM silver_profiles p)
SELECT b.gender, b.age_band, count(*) AS profiles,
       count(*) FILTER (WHERE per.n > 0) AS reviewers, coalesce(sum(per.n), 0) AS reviews,
       (SELECT avg(r.review_score) FROM silver_reviews r JOIN banded b2 ON r.profile = b2.profile
        WHERE b2.gender = b.gender AND b2.age_band = b.age_band) AS avg_given_score
FROM banded b LEFT JOIN per ON b.profile = per.profile
GROUP BY b.gender, b.age_band
