-- Every exported airing text as start and end dates.
, parts AS (
    SELECT uid, aired,
           CASE WHEN contains(trim(aired), 'to') THEN string_split(trim(aired), ' to ')[1] ELSE trim(aired) END AS s,
           CASE WHEN contains(trim(aired), 'to') AND NOT ends_with(trim(aired), '?')
                THEN string_split(trim(aired), ' to ')[2] END AS e
    FROM animes
)
SELECT uid, aired,
       CASE WHEN regexp_full_match(s, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(s, '%b %d, %Y') AS DATE) END AS aired_start_date,
       CASE WHEN regexp_full_match(e, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(e, '%b %d, %Y') AS DATE) END AS aired_end_date
FROM parts
