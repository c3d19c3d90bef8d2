WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), supply AS (
  SELECT k.neighbourhood_id, count(*) AS listings, avg(l.price) AS mean_price,
         count(*) FILTER (WHERE l.room_type = 'Entire home/apt') AS entire,
         count(l.room_type) AS typed
  FROM listings AS l JOIN k ON l.neighbourhood = k.neighbourhood GROUP BY k.neighbourhood_id
), demand AS (
  SELECT k.neighbourhood_id, count(*) AS reviews, count(DISTINCT r.reviewer_id) AS reviewers
  FROM reviews AS r JOIN listings AS l ON r.listing_id = l.id JOIN k ON l.neighbourhood = k.neighbourhood
  WHERE r.reviewer_id IS NOT NULL AND r.reviewer_name IS NOT NULL
  GROUP BY k.neighbourhood_id
)
SELECT k.neighbourhood_id, k.neighbourhood,
       CAST(coalesce(s.listings, 0) AS BIGINT) AS listings,
       CAST(s.mean_price AS DOUBLE) AS mean_price,
       CASE WHEN s.typed > 0 THEN 100.0e0 * s.entire / s.typed END AS entire_home_percent,
       CAST(coalesce(d.reviews, 0) AS BIGINT) AS reviews,
       CAST(coalesce(d.reviewers, 0) AS BIGINT) AS reviewers
FROM k LEFT JOIN supply AS s ON k.neighbourhood_id = s.neighbourhood_id
LEFT JOIN demand AS d ON k.neighbourhood_id = d.neighbourhood_id
