WITH v AS (SELECT CAST(minimum_nights AS DOUBLE) AS x FROM listings WHERE minimum_nights > 0 AND minimum_nights <= 30),
s AS (
  SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
         stddev_samp(x) * pow(CAST(count(*) AS DOUBLE), -0.2e0) AS h FROM v
), g AS (
  SELECT CAST(range AS INTEGER) AS point, s.lo - 3 * s.h + range * ((s.hi - s.lo + 6 * s.h) / 99) AS gx
  FROM range(100), s WHERE s.n >= 2 AND s.h > 0
)
SELECT g.point, g.gx AS x,
       sum(exp(-0.5e0 * pow((g.gx - v.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN v CROSS JOIN s
GROUP BY g.point, g.gx, s.n, s.h
