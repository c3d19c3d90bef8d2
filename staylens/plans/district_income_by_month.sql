WITH l AS (
  SELECT id, neighbourhood_cleansed AS neighbourhood,
         CASE WHEN regexp_full_match(p, '[+-]?\d+(\.\d+)?') THEN CAST(p AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(host_since, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) END AS joined
  FROM (SELECT *, regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS p FROM listing_details) AS d
), r AS (
  SELECT l.neighbourhood, date_trunc('month', d)::DATE AS month, count(*) AS reviews, sum(4 * coalesce(l.price, 0)) AS income
  FROM (SELECT listing_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM reviews) AS x
  JOIN l ON l.id = x.listing_id WHERE d IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT r.neighbourhood, r.month, count(l.id) AS listings
  FROM r LEFT JOIN l ON l.neighbourhood IS NOT DISTINCT FROM r.neighbourhood AND l.joined <= last_day(r.month) GROUP BY 1, 2
)
SELECT r.neighbourhood, strftime(r.month, '%Y-%m') AS month, CAST(r.reviews AS BIGINT) AS reviews,
       CAST(4 * r.reviews AS BIGINT) AS booked_nights, r.income, CAST(s.listings AS BIGINT) AS listings,
       CAST(s.listings * day(last_day(r.month)) AS BIGINT) AS available_nights,
       CASE WHEN s.listings > 0 THEN 100.0e0 * 4 * r.reviews / (s.listings * day(last_day(r.month))) END AS occupancy_rate
FROM r JOIN s ON s.neighbourhood IS NOT DISTINCT FROM r.neighbourhood AND s.month = r.month
