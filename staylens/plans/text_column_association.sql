WITH texts AS (
  SELECT id, description, host_since, neighbourhood, neighbourhood_cleansed, property_type, room_type, price,
         instant_bookable, cancellation_policy
  FROM listing_details
), l AS (
  UNPIVOT texts ON description, host_since, neighbourhood, neighbourhood_cleansed, property_type, room_type, price,
                   instant_bookable, cancellation_policy INTO NAME col VALUE val
), names AS (
  SELECT unnest(['description', 'host_since', 'neighbourhood', 'neighbourhood_cleansed', 'property_type', 'room_type',
                 'price', 'instant_bookable', 'cancellation_policy']) AS col
), o AS (
  SELECT a.col AS column_a, b.col AS column_b, a.val AS va, b.val AS vb, count(*) AS o
  FROM l AS a JOIN l AS b ON a.id = b.id AND a.col < b.col GROUP BY ALL
), m AS (
  SELECT column_a, column_b, o, va, vb, sum(o) OVER (PARTITION BY column_a, column_b, va) AS ra,
         sum(o) OVER (PARTITION BY column_a, column_b, vb) AS rb
  FROM o
), s AS (
  SELECT column_a, column_b, sum(o) AS n, sum(o::DOUBLE * o / (ra * rb)) - 1 AS phi,
         least(count(DISTINCT va), count(DISTINCT vb)) AS fewer
  FROM m GROUP BY column_a, column_b
)
SELECT a.col AS column_a, b.col AS column_b, CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN fewer > 1 THEN sqrt(greatest(phi, 0) / (fewer - 1)) END AS v
FROM names AS a JOIN names AS b ON a.col < b.col LEFT JOIN s ON s.column_a = a.col AND s.column_b = b.col
