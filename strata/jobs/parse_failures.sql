-- Per parsed field: present inputs after deduplication and those that became NULL.
, t AS (
    SELECT s.aired, s.episodes AS raw_episodes, s.ranked AS raw_ranked, p.episodes, p.ranked,
           p.aired_start_date, p.aired_end_date
    FROM title_survivors s JOIN silver_titles p ON s.anime_id IS NOT DISTINCT FROM p.anime_id
)
SELECT 'aired_start' AS field, count(*) FILTER (WHERE aired IS NOT NULL) AS inputs,
       count(*) FILTER (WHERE aired IS NOT NULL AND aired_start_date IS NULL) AS failures FROM t
UNION ALL SELECT 'aired_end',
       count(*) FILTER (WHERE contains(trim(aired), 'to') AND NOT ends_with(trim(aired), '?')),
       count(*) FILTER (WHERE contains(trim(aired), 'to') AND NOT ends_with(trim(aired), '?') AND aired_end_date IS NULL) FROM t
UNION ALL SELECT 'episodes', count(*) FILTER (WHERE raw_episodes IS NOT NULL),
       count(*) FILTER (WHERE raw_episodes IS NOT NULL AND episodes IS NULL) FROM t
UNION ALL SELECT 'ranked', count(*) FILTER (WHERE raw_ranked IS NOT NULL),
       count(*) FILTER (WHERE raw_ranked IS NOT NULL AND ranked IS NULL) FROM t
UNION ALL SELECT 'birthday', count(*) FILTER (WHERE s.birthday IS NOT NULL),
       count(*) FILTER (WHERE s.birthday IS NOT NULL AND p.birthday_date IS NULL)
FROM profile_survivors s JOIN silver_profiles p ON s.profile IS NOT DISTINCT FROM p.profile
UNION ALL SELECT 'scores', count(*) FILTER (WHERE s.scores IS NOT NULL),
       count(*) FILTER (WHERE s.scores IS NOT NULL AND c.score_overall IS NULL)
FROM review_survivors s JOIN cleaned_reviews c ON s.review_id IS NOT DISTINCT FROM c.review_id
