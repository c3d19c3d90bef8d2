WITH d AS (
  SELECT neighbourhood_cleansed AS neighbourhood,
         CAST(year(CASE WHEN regexp_full_match(host_since, '\d{4}-\d{2}-\d{2}')
                        THEN CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(p, '[+-]?\d+(\.\d+)?') THEN CAST(p AS DOUBLE) END AS price
  FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS p
        FROM listing_details) AS x
)
SELECT neighbourhood, year, CAST(count(*) AS BIGINT) AS listings, CAST(count(price) AS BIGINT) AS priced,
       avg(price) AS mean_price
FROM d WHERE year IS NOT NULL GROUP BY 1, 2
