WITH v AS (
  SELECT DISTINCT r.reviewer_id, l.neighbourhood
  FROM reviews AS r JOIN listings AS l ON r.listing_id = l.id
  WHERE r.reviewer_id IS NOT NULL AND r.reviewer_name IS NOT NULL
    AND l.neighbourhood IN (SELECT neighbourhood FROM neighbourhoods)
), g AS (
  SELECT neighbourhood, count(*) AS guests FROM v GROUP BY neighbourhood
)
SELECT a.neighbourhood, b.neighbourhood AS other, g.guests, count(*) AS shared_guests,
       100.0 * count(*) / g.guests AS percent
FROM v AS a
JOIN v AS b ON a.reviewer_id = b.reviewer_id AND a.neighbourhood <> b.neighbourhood
JOIN g ON g.neighbourhood = a.neighbourhood
GROUP BY a.neighbourhood, b.neighbourhood, g.guests
