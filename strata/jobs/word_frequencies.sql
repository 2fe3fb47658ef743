-- The hundred most frequent letter words across review texts.
, w AS (SELECT row_number() OVER () AS rid, list_transform(regexp_extract_all(text, '\p{L}+'), lambda x: lower(x)) AS ws FROM silver_reviews),
occ AS (SELECT word, count(*) AS occurrences FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word),
rev AS (SELECT word, count(*) AS reviews FROM (SELECT DISTINCT rid, unnest(ws) AS word FROM w) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY o.occurrences DESC, o.word) AS INTEGER) AS rank, o.word, o.occurrences, r.reviews
FROM occ o JOIN rev r ON o.word = r.word
ORDER BY o.occurrences DESC, o.word LIMIT 100
