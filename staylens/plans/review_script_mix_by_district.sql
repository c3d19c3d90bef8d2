WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), r AS (
  SELECT k.neighbourhood_id, k.neighbourhood,
         CAST(year(CASE WHEN regexp_full_match(v.date, '\d{4}-\d{2}-\d{2}')
                        THEN CAST(try_strptime(v.date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year,
         CASE WHEN regexp_matches(v.comments, '\p{Hangul}') THEN 'Hangul'
              WHEN regexp_matches(v.comments, '[\p{Hiragana}\p{Katakana}]') THEN 'Kana'
              WHEN regexp_matches(v.comments, '\p{Han}') THEN 'Han'
              WHEN regexp_matches(v.comments, '\p{Latin}') THEN 'Latin'
              ELSE 'Other' END AS script
  FROM reviews AS v JOIN listings AS l ON v.listing_id = l.id JOIN k ON l.neighbourhood = k.neighbourhood
  WHERE v.comments IS NOT NULL
), c AS (
  SELECT neighbourhood_id, neighbourhood, year, script, count(*) AS reviews
  FROM r WHERE year IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT neighbourhood_id, neighbourhood, year, script, CAST(reviews AS BIGINT) AS reviews,
       100.0e0 * reviews / sum(reviews) OVER (PARTITION BY neighbourhood_id, year) AS percent
FROM c
