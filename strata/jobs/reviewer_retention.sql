-- Profiles by first active week, and how many are active in each later one.
WITH active AS (
    SELECT DISTINCT trim(profile) AS profile, CAST(date_trunc('week', written_at) AS DATE) AS week
    FROM review_feed WHERE written_at IS NOT NULL AND trim(profile) <> ''),
cohorts AS (SELECT profile, min(week) AS cohort_week FROM active GROUP BY profile),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (profile) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
