-- The five profiles whose favorite titles overlap each profile's own most, at a similarity of 0.3 or more.
, favorites AS (
    SELECT profile, list(DISTINCT anime_id) AS ids
    FROM favorites_bridge WHERE profile IS NOT NULL AND anime_id IN (SELECT anime_id FROM silver_titles) GROUP BY profile HAVING count(DISTINCT anime_id) >= 5),
pairs AS (
    SELECT a.profile, b.profile AS neighbour, CAST(len(list_intersect(a.ids, b.ids)) AS BIGINT) AS shared, len(a.ids) + len(b.ids) AS total
    FROM favorites a JOIN favorites b ON a.profile != b.profile),
ranked AS (
    SELECT *, shared / (total - shared) AS similarity, row_number() OVER (PARTITION BY profile ORDER BY shared / (total - shared) DESC, neighbour) AS rank
    FROM pairs WHERE shared / (total - shared) >= 0.3)
SELECT profile, CAST(rank AS INTEGER) AS rank, neighbour, shared, similarity FROM ranked WHERE rank <= 5
