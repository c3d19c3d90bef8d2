WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
)
SELECT l.id, l.host_id, l.host_name, l.neighbourhood, k.neighbourhood_id
FROM listings AS l JOIN k ON l.neighbourhood = k.neighbourhood
