WITH s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5e0 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5e0 ELSE max(x) END AS hi
  FROM (SELECT CAST(number_of_reviews AS DOUBLE) AS x FROM listings WHERE number_of_reviews IS NOT NULL) AS v
), b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10)),
c AS (
  SELECT CAST(least(floor((CAST(number_of_reviews AS DOUBLE) - s.lo) / ((s.hi - s.lo) / 10)), 9) AS INTEGER) AS bin,
         count(*) AS n
  FROM listings, s WHERE number_of_reviews IS NOT NULL GROUP BY 1
)
SELECT b.bin, s.lo + b.bin * ((s.hi - s.lo) / 10) AS lo, s.lo + b.bin * ((s.hi - s.lo) / 10) + (s.hi - s.lo) / 10 AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin
