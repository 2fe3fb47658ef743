-- The ten words that most set each title's reviews apart.
, words AS (SELECT DISTINCT review_id, anime_id, rid, lower(w) AS word
            FROM (SELECT *, unnest(regexp_extract_all(text, '\p{L}+')) AS w
                  FROM (SELECT *, row_number() OVER () AS rid FROM silver_reviews))),
counts AS (SELECT anime_id, word, count(*) AS reviews FROM words GROUP BY ALL),
spread AS (SELECT word, count(*) AS titles FROM counts GROUP BY word),
weighed AS (SELECT anime_id, word, reviews,
                   round(reviews * ln((SELECT count(DISTINCT anime_id) FROM silver_reviews) / titles), 6) AS weight
            FROM counts JOIN spread USING (word)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY anime_id ORDER BY weight DESC, word) AS INTEGER) AS rank
           FROM weighed WHERE weight <> 0)
SELECT anime_id, rank, word, reviews, weight FROM ranked WHERE rank <= 10
