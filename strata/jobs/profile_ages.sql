-- Every exported birthday as a date and an age on 2021-02-28.
, d AS (
    SELECT profile, birthday,
           CASE WHEN regexp_full_match(birthday, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(birthday, '%b %d, %Y') AS DATE) END AS birthday_date
    FROM profiles
)
SELECT profile, birthday, birthday_date,
       CAST(floor((
           (year(DATE '2021-02-28') - year(birthday_date)) * 12 + (month(DATE '2021-02-28') - month(birthday_date))
           + CASE WHEN day(DATE '2021-02-28') = day(birthday_date)
                    OR (DATE '2021-02-28' = last_day(DATE '2021-02-28') AND birthday_date = last_day(birthday_date))
                  THEN 0 ELSE (day(DATE '2021-02-28') - day(birthday_date)) / 31.0 END
       ) / 12) AS BIGINT) AS age
FROM d
