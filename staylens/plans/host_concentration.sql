WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), per_host AS (
  SELECT k.neighbourhood_id, k.neighbourhood, l.host_id, count(*) AS n
  FROM listings AS l JOIN k ON l.neighbourhood = k.neighbourhood
  GROUP BY 1, 2, 3
)
SELECT neighbourhood_id, neighbourhood, CAST(sum(n) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS hosts,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS multi_listing_hosts,
       CAST(max(n) AS BIGINT) AS largest_host_listings, 100.0e0 * max(n) / sum(n) AS largest_host_share
FROM per_host GROUP BY 1, 2
