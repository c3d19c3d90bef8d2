WITH l AS (
  SELECT room_type, minimum_nights, price FROM listings WHERE room_type IS NOT NULL AND price IS NOT NULL
), w AS (
  SELECT l.room_type, x.nights, l.minimum_nights - x.nights AS d, l.price::DOUBLE AS price,
         (1 - (abs(l.minimum_nights - x.nights) / 7.0e0) ** 3) ** 3 AS weight
  FROM l, (SELECT unnest(range(1, 31)) AS nights) AS x WHERE abs(l.minimum_nights - x.nights) < 7
), s AS (
  SELECT room_type, nights, count(*) FILTER (WHERE d = 0) AS listings, sum(weight) AS s0, sum(weight * d) AS s1,
         sum(weight * d * d) AS s2, sum(weight * price) AS t0, sum(weight * d * price) AS t1
  FROM w GROUP BY room_type, nights
)
SELECT room_type, CAST(nights AS BIGINT) AS minimum_nights, CAST(listings AS BIGINT) AS listings,
       CASE WHEN s0 * s2 - s1 * s1 > 1e-9 * s0 * s0 THEN (s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1) ELSE t0 / s0 END AS price_trend
FROM s
