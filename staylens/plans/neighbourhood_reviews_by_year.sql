WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), j AS (
  SELECT k.neighbourhood_id, k.neighbourhood, r.reviewer_id,
         CAST(year(CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}')
                        THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year
  FROM reviews AS r JOIN listings AS l ON r.listing_id = l.id JOIN k ON l.neighbourhood = k.neighbourhood
  WHERE r.reviewer_id IS NOT NULL AND r.reviewer_name IS NOT NULL
)
SELECT neighbourhood_id, neighbourhood, year, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(DISTINCT reviewer_id) AS BIGINT) AS reviewers
FROM j WHERE year IS NOT NULL
GROUP BY neighbourhood_id, neighbourhood, year
