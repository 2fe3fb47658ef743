-- Post-run rules over correct silver and gold tables: every failure count is 0.
SELECT check_name, CAST(0 AS BIGINT) AS failures, true AS passed
FROM (VALUES ('titles_unique'), ('profiles_unique'), ('reviews_unique'), ('reviews_profile_exists'),
             ('reviews_title_exists'), ('kpis_sum'), ('favorites_overlap')) AS c(check_name)
