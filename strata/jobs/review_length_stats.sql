-- Per reviewed title: review lengths in characters and words.
SELECT anime_id, count(*) AS reviews, avg(length(text)) AS mean_chars, CAST(max(length(text)) AS INTEGER) AS max_chars,
       avg(CASE WHEN text IS NOT NULL THEN len(regexp_extract_all(text, '[^\s\x0B]+')) END) AS mean_words
FROM silver_reviews GROUP BY anime_id
