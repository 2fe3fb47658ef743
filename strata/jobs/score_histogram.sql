-- Reviews per given score per title.
SELECT anime_id,
  count(*) FILTER (WHERE review_score = 0) AS s0, count(*) FILTER (WHERE review_score = 1) AS s1,
  count(*) FILTER (WHERE review_score = 2) AS s2, count(*) FILTER (WHERE review_score = 3) AS s3,
  count(*) FILTER (WHERE review_score = 4) AS s4, count(*) FILTER (WHERE review_score = 5) AS s5,
  count(*) FILTER (WHERE review_score = 6) AS s6, count(*) FILTER (WHERE review_score = 7) AS s7,
  count(*) FILTER (WHERE review_score = 8) AS s8, count(*) FILTER (WHERE review_score = 9) AS s9,
  count(*) FILTER (WHERE review_score = 10) AS s10,
  count(*) FILTER (WHERE review_score IS NULL OR review_score NOT IN (0,1,2,3,4,5,6,7,8,9,10)) AS s_other
FROM silver_reviews GROUP BY anime_id
