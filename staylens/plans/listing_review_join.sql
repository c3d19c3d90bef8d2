WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), lk AS (
  SELECT l.id, l.host_id, l.host_name, l.neighbourhood, k.neighbourhood_id
  FROM listings AS l JOIN k ON l.neighbourhood = k.neighbourhood
)
SELECT lk.host_id, lk.host_name, lk.neighbourhood, lk.neighbourhood_id,
       r.listing_id, r.date, r.reviewer_id, r.reviewer_name
FROM reviews AS r JOIN lk ON r.listing_id = lk.id
WHERE r.reviewer_id IS NOT NULL AND r.reviewer_name IS NOT NULL
