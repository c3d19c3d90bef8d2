WITH v AS (SELECT CAST(minimum_nights AS DOUBLE) AS x FROM listings WHERE minimum_nights > 0 AND minimum_nights <= 30),
s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5e0 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5e0 ELSE max(x) END AS hi, count(*) AS n
  FROM v
), b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(31)),
c AS (
  SELECT CAST(least(floor((x - s.lo) / ((s.hi - s.lo) / 31)), 30) AS INTEGER) AS bin, count(*) AS n
  FROM v, s GROUP BY 1
)
SELECT b.bin, s.lo + b.bin * ((s.hi - s.lo) / 31) AS lo, s.lo + b.bin * ((s.hi - s.lo) / 31) + (s.hi - s.lo) / 31 AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count,
       coalesce(c.n, 0) / (s.n * ((s.hi - s.lo) / 31)) AS density
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin
