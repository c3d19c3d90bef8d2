WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
)
SELECT r.reviewer_id AS "user", k.neighbourhood_id AS item, CAST(count(*) AS DOUBLE) AS rating
FROM reviews AS r
JOIN listings AS l ON r.listing_id = l.id
JOIN k ON l.neighbourhood = k.neighbourhood
WHERE r.reviewer_id IS NOT NULL AND r.reviewer_name IS NOT NULL
GROUP BY r.reviewer_id, k.neighbourhood_id
