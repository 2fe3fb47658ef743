-- Names colliding after trimming, and trimmed names differing only in case.
, names AS (SELECT DISTINCT profile FROM profiles WHERE profile IS NOT NULL)
SELECT 'padding' AS kind, trim(profile) AS name, count(*) AS spellings
FROM names GROUP BY trim(profile) HAVING count(*) > 1
UNION ALL
SELECT 'case', lower(t), count(*) FROM (SELECT DISTINCT trim(profile) AS t FROM names)
GROUP BY lower(t) HAVING count(*) > 1
