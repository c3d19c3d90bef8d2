WITH r AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                        THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year,
         CASE WHEN regexp_matches(comments, '\p{Hangul}') THEN 'Hangul'
              WHEN regexp_matches(comments, '[\p{Hiragana}\p{Katakana}]') THEN 'Kana'
              WHEN regexp_matches(comments, '\p{Han}') THEN 'Han'
              WHEN regexp_matches(comments, '\p{Latin}') THEN 'Latin'
              ELSE 'Other' END AS script
  FROM reviews WHERE comments IS NOT NULL
), c AS (
  SELECT year, script, count(*) AS reviews FROM r WHERE year IS NOT NULL GROUP BY 1, 2
)
SELECT year, script, CAST(reviews AS BIGINT) AS reviews,
       100.0e0 * reviews / sum(reviews) OVER (PARTITION BY year) AS percent
FROM c
