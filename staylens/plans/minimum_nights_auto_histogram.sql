WITH v AS (SELECT CAST(minimum_nights AS DOUBLE) AS x FROM listings WHERE minimum_nights IS NOT NULL),
st AS (
  SELECT min(x) AS mn, max(x) AS mx, count(*) AS n,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM v
), k AS (
  SELECT *, 2.0e0 * (q75 - q25) / pow(CAST(n AS DOUBLE), 1.0e0 / 3.0e0) AS h FROM st
), s AS (
  SELECT CASE WHEN mn = mx THEN mn - 0.5e0 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5e0 ELSE mx END AS hi, n,
         CAST(least(greatest(CASE WHEN h > 0 THEN ceil((mx - mn) / h) ELSE floor(sqrt(CAST(n AS DOUBLE))) END, 1), 50) AS INTEGER) AS bins
  FROM k
), b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50)),
c AS (
  SELECT CAST(least(floor((x - s.lo) / ((s.hi - s.lo) / s.bins)), s.bins - 1) AS INTEGER) AS bin, count(*) AS n
  FROM v, s GROUP BY 1
)
SELECT b.bin, s.lo + b.bin * ((s.hi - s.lo) / s.bins) AS lo,
       s.lo + b.bin * ((s.hi - s.lo) / s.bins) + (s.hi - s.lo) / s.bins AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count,
       coalesce(c.n, 0) / (s.n * ((s.hi - s.lo) / s.bins)) AS density
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin
WHERE b.bin < s.bins
