WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), r AS (
  SELECT reviewer_id, listing_id,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM reviews WHERE reviewer_id IS NOT NULL AND reviewer_name IS NOT NULL
), dist AS (
  SELECT r.reviewer_id, count(DISTINCT k.neighbourhood_id) AS districts
  FROM r JOIN listings AS l ON r.listing_id = l.id JOIN k ON l.neighbourhood = k.neighbourhood
  GROUP BY r.reviewer_id
)
SELECT a.reviewer_id, a.reviews, a.listings, CAST(coalesce(dist.districts, 0) AS BIGINT) AS districts,
       a.first_date, a.last_date
FROM (SELECT reviewer_id, CAST(count(*) AS BIGINT) AS reviews,
             CAST(count(DISTINCT listing_id) AS BIGINT) AS listings,
             min(d) AS first_date, max(d) AS last_date
      FROM r GROUP BY reviewer_id) AS a
LEFT JOIN dist ON a.reviewer_id = dist.reviewer_id
