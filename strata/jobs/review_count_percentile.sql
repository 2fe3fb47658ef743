-- Each dated title's percentile of review count within its airing year.
, c AS (SELECT anime_id, count(*) AS n FROM silver_reviews GROUP BY anime_id),
d AS (SELECT t.anime_id, CAST(year(t.aired_start_date) AS INTEGER) AS year, coalesce(c.n, 0) AS review_count
      FROM silver_titles t LEFT JOIN c ON t.anime_id = c.anime_id
      WHERE t.aired_start_date IS NOT NULL AND t.anime_id IS NOT NULL)
SELECT anime_id, year, review_count,
       CASE WHEN count(*) OVER (PARTITION BY year) > 1
            THEN (rank() OVER (PARTITION BY year ORDER BY review_count) - 1) / (count(*) OVER (PARTITION BY year) - 1)
            ELSE 0.0 END AS pct
FROM d
