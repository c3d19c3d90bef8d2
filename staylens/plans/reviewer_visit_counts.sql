WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), j AS (
  SELECT r.reviewer_id, r.reviewer_name, k.neighbourhood_id, k.neighbourhood
  FROM reviews AS r
  JOIN listings AS l ON r.listing_id = l.id
  JOIN k ON l.neighbourhood = k.neighbourhood
  WHERE r.reviewer_id IS NOT NULL AND r.reviewer_name IS NOT NULL
)
SELECT reviewer_id, reviewer_name, neighbourhood_id, neighbourhood, CAST(count(*) AS BIGINT) AS count
FROM j GROUP BY reviewer_id, reviewer_name, neighbourhood_id, neighbourhood
