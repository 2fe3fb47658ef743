-- Gender and age band of the people in the analysts' tables; ids depend on the secret.
, banded AS (SELECT gender, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band FROM silver_profiles WHERE profile IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY gender, age_band) AS n FROM banded),
smallest AS (SELECT DISTINCT gender, age_band, n FROM sized WHERE n >= 5 ORDER BY n, gender NULLS LAST, age_band NULLS LAST LIMIT 1),
hidden AS (
    SELECT s.gender, s.age_band,
           s.n < 5 OR (m.n IS NOT NULL AND (SELECT count(*) FROM sized WHERE n < 5) BETWEEN 1 AND 4) AS hide
    FROM sized s LEFT JOIN smallest m ON s.gender IS NOT DISTINCT FROM m.gender AND s.age_band IS NOT DISTINCT FROM m.age_band)
SELECT CASE WHEN NOT hide THEN gender END AS gender, CASE WHEN NOT hide THEN age_band END AS age_band FROM hidden
