-- Keys repeated in the exports: records and distinct versions of the other columns.
SELECT 'animes' AS table_name, CAST(uid AS VARCHAR) AS key_text, count(*) AS records,
       count(DISTINCT (title, synopsis, genre, aired, episodes, members, popularity, ranked, score, img_url, link)) AS versions
FROM animes GROUP BY uid HAVING count(*) > 1
UNION ALL
SELECT 'profiles', trim(profile), count(*), count(DISTINCT (gender, birthday, favorites_anime, link))
FROM profiles GROUP BY trim(profile) HAVING count(*) > 1
UNION ALL
SELECT 'reviews', CAST(uid AS VARCHAR), count(*), count(DISTINCT (profile, anime_uid, text, score, scores, link))
FROM reviews GROUP BY uid HAVING count(*) > 1
