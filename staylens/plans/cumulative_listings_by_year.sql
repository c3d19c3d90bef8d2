WITH y AS (
  SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS listings
  FROM (SELECT CASE WHEN regexp_full_match(host_since, '\d{4}-\d{2}-\d{2}')
                    THEN CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) END AS d
        FROM listing_details) AS x
  WHERE d IS NOT NULL GROUP BY 1
)
SELECT year, CAST(listings AS BIGINT) AS listings,
       CAST(sum(listings) OVER (ORDER BY year) AS BIGINT) AS total_listings
FROM y
